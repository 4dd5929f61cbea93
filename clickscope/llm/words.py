"""Hashes of words and of runs of words, for many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

CHARS_AT_ONCE = 4_000_000
_ALPHANUMERIC = re.compile(rb"[a-z0-9\x80-\xff]+")


def portions(texts: pd.Series, chars: int = CHARS_AT_ONCE) -> Iterator[slice]:
    """Runs of rows of about ``chars`` characters, a longer text alone."""
    ends = texts.str.len().cumsum().to_numpy()
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + chars, side="right")))
        yield slice(begin, end)
        begin = end


def word_hashes(texts: list[str], alphanumeric: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and each text's number of words.

    Words are parted by ASCII white space, and A-Z are lower-cased. With
    ``alphanumeric``, they are parted by every ASCII character that isn't a
    letter or digit, and all letters are lower-cased.
    """
    if alphanumeric:
        split = [_ALPHANUMERIC.findall(t.lower().encode("utf-8", "surrogatepass")) for t in texts]
    else:
        split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.array([len(words) for words in split], np.int64)
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, counts.sum()), counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (they stay distinct)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingle_sets(texts: list[str], length: int) -> list[np.ndarray]:
    """Each text's set of runs of ``length`` words, as sorted hashes.

    A text of fewer words has its whole sequence as the only member; one
    without words has an empty set.
    """
    words, counts = word_hashes(texts)
    hashes = np.zeros(len(words), np.uint64)
    for i in range(length):
        hashes[: max(0, len(words) - i)] += mixed(words[i:] + np.uint64(i + 1))
    hashes = mixed(hashes)
    sets = []
    for end, n in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True):
        if n >= length:
            sets.append(np.unique(hashes[end - n : end - length + 1]))
        elif n:
            whole = sum(int(mixed(words[end - n + i : end - n + i + 1] + np.uint64(i + 1))[0]) for i in range(n))
            sets.append(mixed(np.array([(whole + n) % 2**64], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
