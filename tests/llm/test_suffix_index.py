"""The family of suffix arrays against a plain search of everything added before."""

import numpy as np
import pytest

from clickscope.llm.suffix_index import SuffixFamily


@pytest.mark.parametrize("length", [3, 8])
def test_matches_and_levels_equal_brute_force(length):
    random = np.random.default_rng(length)
    family, seen = SuffixFamily(length), {}
    for batch in range(12):
        # Few different bytes, zero among them, so that many suffixes begin alike.
        texts = [random.choice([0, 1, 255], size=size).astype(np.uint8) for size in random.integers(length, 40, 1 + 3 * (batch % 4))]
        data, places, documents = np.concatenate(texts), [], []
        for i, text in enumerate(texts):
            begin = sum(len(t) for t in texts[:i])
            places += range(begin, begin + len(text) - length + 1)
            documents += [100 * batch + i] * (len(text) - length + 1)
        found = family.add(data, np.array(places), np.array(documents))
        begun = [data[p : p + length].tobytes() for p in places]
        for window, document in zip(begun, documents, strict=True):
            seen.setdefault(window, document)
        assert found.tolist() == [seen[w] < d for w, d in zip(begun, documents, strict=True)]
        levels = [[level.data[p : p + length].tobytes() for p in level.places] for level in family.levels]
        assert all(windows == sorted(set(windows)) for windows in levels)
        assert sorted(w for windows in levels for w in windows) == sorted(seen)
        assert all(len(a) >= 2 * len(b) for a, b in zip(levels, levels[1:], strict=False))
