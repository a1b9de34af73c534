"""Byte-pair merges of many words at once.

A segment tree over the ranks of adjacent pairs has the leftmost pair of the lowest rank
in its root.  A merge changes up to three leaves and the nodes above them, so it takes a
logarithmic number of steps.  The trees of equally large words are the rows of a matrix,
and every step is taken for all of them together.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int64(1 << 62)
#: Entries of the trees that are worked on at once.
_CELLS = 4_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if it prints, else the next one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class PairMerger:
    """Merges the bytes of words by a vocabulary and its ranked pairs; `suffix` marks a word's last byte."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = "") -> None:
        letters = byte_letters()
        self._first = np.array([vocabulary[c] for c in letters])
        self._last = np.array([vocabulary[c + suffix] for c in letters])
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = np.append(pairs[order], np.iinfo(np.int64).max), np.append(order, 0)
        self._merged = np.array([vocabulary[a + b] for a, b in merges])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the pair of two ids, _NONE for pairs that don't merge; -1 is no id."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._ranks[at], _NONE)

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of every word, as little-endian unsigned 32-bit numbers."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(e) for e in encoded], np.int64)
        leaves = 1 << np.ceil(np.log2(np.maximum(lengths - 1, 1))).astype(np.int64)
        out: list[bytes] = [b""] * len(words)
        for size in np.unique(leaves[lengths > 0]).tolist():
            members = np.flatnonzero((leaves == size) & (lengths > 0))
            for start in range(0, len(members), max(1, _CELLS // size)):
                part = members[start : start + max(1, _CELLS // size)]
                ids = self._merge_rows([encoded[i] for i in part], lengths[part], size)
                kept = ids >= 0
                flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
                for i, a, b in zip(part.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    out[i] = flat[a:b]
        return out

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, size: int) -> np.ndarray:
        """Ids of words that have up to `size` adjacent pairs; row by row, -1 where there is none."""
        rows, width = len(words), size + 3
        place = np.arange(width)
        inside = (place >= 1) & (place <= lengths[:, None])
        ids = np.full((rows, width), -1)
        ids[inside] = self._first[np.frombuffer(b"".join(words), np.uint8)]
        ids[np.arange(rows), lengths] = self._last[[w[-1] for w in words]]
        ranks = self._rank(ids[:, 1 : size + 1], ids[:, 2 : size + 2])
        tree = np.full((rows, 2 * size), _NONE)
        tree[:, size:] = np.where(ranks == _NONE, _NONE, ranks * width + place[1 : size + 1])
        level = size // 2
        while level:
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(rows, level, 2).min(2)
            level //= 2
        after, before = np.tile(place + 1, (rows, 1)), np.tile(place - 1, (rows, 1))
        row = np.arange(rows)
        while len(row := row[tree[row, 1] != _NONE]):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = self._merged[rank], -1
            after[row, at], before[row, right] = right, at
            pair_at, pair_left = self._rank(ids[row, at], ids[row, right]), self._rank(ids[row, left], ids[row, at])
            # The removed place has no pair any more; the merged one and its left neighbour have new ones.
            changed = np.concatenate([gone, at, np.where(left > 0, left, at)])
            values = np.concatenate([np.full(len(row), _NONE), pair_at, np.where(left > 0, pair_left, pair_at)])
            rows3 = np.tile(row, 3)
            held = changed <= size
            changed, values, rows3 = changed[held], values[held], rows3[held]
            node = changed + size - 1
            tree[rows3, node] = np.where(values == _NONE, _NONE, values * width + changed)
            level = size
            while level > 1:
                node >>= 1
                level >>= 1
                tree[rows3, node] = np.minimum(tree[rows3, 2 * node], tree[rows3, 2 * node + 1])
        return ids
