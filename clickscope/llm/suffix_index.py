"""Suffix arrays in a logarithmic family, and the anchors that keep them small.

Only suffixes whose first bytes may occur in another document enter an
array. They are found at anchors: places whose next ANCHOR bytes hash
lowest in some window of the length looked for. Equal windows have equal
anchors, so windows can only be equal where their anchors are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ANCHOR = 16


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place of ``data`` (uint8) on; the last places are left out."""
    count = len(data) - ANCHOR + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    mixed = np.zeros(count, np.uint64)
    for i in range(0, ANCHOR, 8):
        mixed ^= np.ndarray(count, "<u8", data.data, i, (1,))
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def find_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether each place is the anchor of a window of ``length`` bytes around it; of equals all are."""
    width = length - ANCHOR + 1
    if len(hashes) < width:
        return np.zeros(len(hashes), bool)
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return _sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes


def _beginnings(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes from each of ``places`` on, as values that sort like the suffixes there."""
    if length == 1:
        return data[places]
    every = np.ndarray(max(0, len(data) - length + 1), f"S{length}", np.ascontiguousarray(data).data, 0, (1,))
    return every[places]


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each of some sorted values differs from the one before it."""
    return np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])


@dataclass
class SuffixArray:
    """``places`` of ``data`` in the order of the suffixes that begin there, no two of which begin alike."""

    data: np.ndarray
    places: np.ndarray

    def without_gaps(self, length: int) -> SuffixArray:
        """The same suffixes over those bytes alone that lie in the first ``length`` of one of them."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.places] += 1
        edges[self.places + length] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int64) > 0
        return SuffixArray(self.data[inside], (np.cumsum(inside) - 1)[self.places])


class SuffixFamily:
    """Suffix arrays of all bytes seen so far, each at least twice as large as the next.

    Suffixes are ordered by, and match in, their first ``length`` bytes. With
    a length of 1, data may be of other values than bytes, such as hashes.
    """

    def __init__(self, length: int = 1) -> None:
        self.length = length
        self.levels: list[SuffixArray] = []

    def _merge(self, level: SuffixArray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan the suffixes of ``level`` and the sorted beginnings ``later`` side by side.

        Returns the order of both together, and which of ``later`` match one of ``level``.
        """
        both = np.concatenate([_beginnings(level.data, level.places, self.length), later])
        order = np.argsort(both, kind="stable")  # merges two sorted runs in one pass
        matches = np.zeros(len(both), bool)
        matches[order[~_starts(both[order])]] = True
        return order, matches[len(level.places) :]

    def add(self, data: np.ndarray, *suffixes: np.ndarray) -> np.ndarray:
        """Add suffixes of ``data``, of later documents in order; tells which also begin in an earlier document.

        ``suffixes`` are their places and documents, or the documents alone
        if a suffix begins at every place.

        The batch gets a suffix array of its own, which is scanned against
        every level. What no level has becomes the last level, and levels
        are merged while one is less than twice as large as the next.
        """
        *given, documents = suffixes
        places = given[0] if given else np.arange(len(data))
        beginnings = _beginnings(data, places, self.length)
        order = np.argsort(beginnings, kind="stable")
        ordered, of = beginnings[order], documents[order]
        starts = np.flatnonzero(_starts(ordered))
        alike = np.diff([*starts, len(ordered)])
        distinct = ordered[starts]
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            known |= self._merge(level, distinct)[1]
        repeated = np.empty(len(places), bool)
        repeated[order] = np.repeat(known, alike) | (of > np.repeat(of[starts], alike))
        if not known.all():
            self.levels.append(SuffixArray(data, places[order[starts[~known]]]).without_gaps(self.length))
        while len(self.levels) > 1 and len(self.levels[-2].places) < 2 * len(self.levels[-1].places):
            last, level = self.levels.pop(), self.levels.pop()
            order, _ = self._merge(level, _beginnings(last.data, last.places, self.length))
            joined = np.concatenate([level.places, last.places + len(level.data)])
            self.levels.append(SuffixArray(np.concatenate([level.data, last.data]), joined[order]))
        return repeated
