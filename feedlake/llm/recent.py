"""A bounded cache for values that tasks look up by word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain


class RecentWords:
    """Values by word, for about the `limit` to twice the `limit` words used last.

    `missing` computes the values of a list of new words.  Words longer than
    `longest` characters are not kept.
    """

    def __init__(self, missing: Callable[[list[str]], Iterable[bytes]], limit: int, longest: int = 64) -> None:
        self._missing, self._limit, self._longest = missing, limit, longest
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self._new.get, words))
        if None in found:
            absent = {w for w, f in zip(words, found) if f is None}
            values = {w: v for w in absent if (v := self._old.get(w)) is not None}
            unknown = list(absent - values.keys())
            values.update(zip(unknown, self._missing(unknown)))
            found = [values[w] if f is None else f for w, f in zip(words, found)]
            if len(self._new) > self._limit:
                self._old, self._new = self._new, {}
            for word in [w for w in unknown if len(w) > self._longest]:
                del values[word]
            self._new.update(values)
        return found


def look_up_parts(cache: RecentWords, parts: list[tuple[str, ...]]) -> list[bytes]:
    """The joined values of the parts of every word."""
    values = cache.look_up(list(chain.from_iterable(parts)))
    out, at = [], 0
    for part in parts:
        out.append(values[at] if len(part) == 1 else b"".join(values[at : at + len(part)]))
        at += len(part)
    return out
