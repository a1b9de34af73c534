"""Hashes of words and word sequences, computed for whole batches of texts with numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Equal word sequences always get equal 64-bit
hashes; different ones share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEQUENCE_BASE = np.uint64(0xD1342543DE82EF95)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows holding about CHUNK_BYTES; null reads as empty.

    Yields first row, end row, the run's UTF-8 bytes, and each row's offsets into them.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (one more entry at the end)."""
    values = _VALUES[fold_case][data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    position = _positions(starts, len(data))
    longest = int(position[inside].max()) + 1
    powers = np.full(longest + 1, _WORD_BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    values *= powers[np.minimum(position, longest)]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def _positions(starts: np.ndarray, size: int) -> np.ndarray:
    """Distance of every byte from the start of the word it belongs to; 0 before the first word."""
    position = np.zeros(size, np.int64)
    position[starts[0] :] = np.arange(starts[0], size) - np.repeat(starts, np.diff(starts, append=size))
    return position


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, np.uint64(length))
    for i in range(length):
        out = out * _SEQUENCE_BASE + words[i : i + n]
    return mix(out)


def sequences_by_text(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs that lie within one text, in order, and each text's number of them."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    hashes = sequence_hashes(words, length)
    at = np.repeat(first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return hashes[at], counts
