"""Character language models with interpolated Kneser-Ney smoothing, several languages side by side.

Texts are lower-cased and every run of other characters than letters
becomes one gap. N-grams are known by a 64-bit hash and kept in sorted
arrays, one per order, with their probability in every language: an n-gram
that one language has never seen still has the probability that smoothing
gives it there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from clickscope.llm.files import map_array

ORDER = 4
AT_ONCE = 1_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


@cache
def _folding() -> np.ndarray:
    """For every character its lower-case letter, or 0 if it isn't a letter."""
    letters = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            letters[code] = ord(char.lower()[0])
    return letters


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' letters and gaps in one array, each text behind a gap, and where each text begins."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    codes = np.frombuffer((" " + " ".join(texts)).encode("utf-32-le", "replace"), np.uint32)
    codes = _folding()[codes]
    begins = np.cumsum(sizes) - sizes
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[begins] = True
    places = np.cumsum(keep) - 1
    return codes[keep], places[begins]


def gram_hashes(codes: np.ndarray, begins: np.ndarray, order: int = ORDER) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each position the codes up to ``order`` - 1 places back (gaps before a text), and hashes of 1 to ``order`` codes."""
    depth = np.arange(len(codes)) - np.repeat(begins, np.diff([*begins, len(codes)]))
    back, hashes = [], []
    total = np.zeros(len(codes), np.uint64)
    for n in range(order):
        shifted = np.zeros_like(codes)
        shifted[n:] = codes[: len(codes) - n]
        shifted[depth < n] = 0
        total = total + (shifted.astype(np.uint64) + np.uint64(1)) * FACTORS[n]
        back.append(shifted)
        hashes.append(total)
    return back, hashes


def count_grams(texts: list[str], order: int = ORDER) -> pd.DataFrame:
    """Every n-gram of ``texts`` as text, with its count."""
    codes, begins = letter_runs(texts)
    back, hashes = gram_hashes(codes, begins, order)
    _, first, counts = np.unique(hashes[-1], return_index=True, return_counts=True)
    grams = np.stack([b[first] for b in reversed(back)], axis=1)
    grams[grams == 0] = ord(" ")
    text = grams.astype("<u4").tobytes().decode("utf-32-le")
    return pd.DataFrame({"gram": [text[i : i + order] for i in range(0, len(text), order)], "n": counts})


def _hash_grams(grams: np.ndarray) -> np.ndarray:
    """Hashes of rows of codes, last character first in weight, as in :func:`gram_hashes`."""
    total = np.zeros(len(grams), np.uint64)
    for n in range(grams.shape[1]):
        total = total + (grams[:, grams.shape[1] - 1 - n].astype(np.uint64) + np.uint64(1)) * FACTORS[n]
    return total


def _context_hash(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    return hashes - (last.astype(np.uint64) + np.uint64(1)) * FACTORS[0]


@dataclass
class Level:
    """One order: sorted n-gram hashes with a probability per language, sorted contexts with a share left for lower orders."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


@dataclass
class LanguageModels:
    """Smoothed models of ``languages``, whose levels are files of ``folder`` that every process maps into memory.

    ``alphabet`` is the number of different characters, one more for all unseen ones.
    """

    folder: str
    languages: list[str]
    alphabet: int
    order: int = ORDER

    def _level(self, order: int) -> Level:
        width = len(self.languages)
        return Level(
            map_array(self.folder, f"{order}.grams.keys", "u8"),
            map_array(self.folder, f"{order}.grams.shares", "f4").reshape(-1, width),
            map_array(self.folder, f"{order}.contexts.keys", "u8"),
            map_array(self.folder, f"{order}.contexts.shares", "f4").reshape(-1, width),
        )

    def smooth(self, counts: pd.DataFrame, discount: np.ndarray) -> Level:
        """The part of a level that all n-grams of some contexts make up; lower levels must have been written.

        ``counts`` has lang, gram and n, and ``discount`` what is taken off every count of each language.
        """
        order = len(counts["gram"].iloc[0])
        grams = np.frombuffer("".join(counts["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, order).copy()
        grams[grams == ord(" ")] = 0
        language, n = np.searchsorted(self.languages, counts["lang"]), counts["n"].to_numpy(np.float64)
        hashes = _hash_grams(grams)
        keys, first, row = np.unique(hashes, return_index=True, return_inverse=True)
        contexts, context = np.unique(_context_hash(hashes, grams[:, -1]), return_inverse=True)
        width = len(self.languages)
        total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, (context, language), n)
        np.add.at(kinds, (context, language), 1)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        chances = np.zeros((len(keys), width))
        chances[row, language] = (n - discount[language]) / total[context, language]
        lower = self._chances(order - 1, [_hash_grams(grams[first, i:]) for i in reversed(range(1, order))], grams[first, -1])
        chances += left[context[first]] * lower
        return Level(keys, chances, contexts, left)

    def _chances(self, order: int, hashes: list[np.ndarray], last: np.ndarray) -> np.ndarray:
        """Probability per language of each position's character after the ``order`` - 1 before it."""
        if order == 0:
            return np.full((len(last), len(self.languages)), 1 / self.alphabet)
        level, wanted = self._level(order), hashes[order - 1]
        places, known = _find(level.keys, wanted)
        found = level.chances[places]
        if not known.all():
            new = ~known
            context, met = _find(level.contexts, _context_hash(wanted[new], last[new]))
            found[new] = np.where(met[:, None], level.left[context], 1.0) * self._chances(order - 1, [h[new] for h in hashes[: order - 1]], last[new])
        return found

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and each text's number of letters."""
        codes, begins = letter_runs(texts)
        _, hashes = gram_hashes(codes, begins, self.order)
        bits = np.empty((len(codes), len(self.languages)), np.float32)
        for i in range(0, len(codes), AT_ONCE):
            part = slice(i, i + AT_ONCE)
            bits[part] = -np.log2(self._chances(self.order, [h[part] for h in hashes], codes[part]))
        sizes = np.diff([*begins, len(codes)])
        letters = np.add.reduceat((codes > 0).astype(np.int64), begins)
        return np.add.reduceat(bits, begins, axis=0, dtype=np.float64) / sizes[:, None], letters
