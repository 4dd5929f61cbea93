"""Secrets in texts: three fixed patterns, and a tagger that learns from them what secrets look like.

The patterns find values behind a key word, access keys and long hex runs.
Their finds in a sample of documents teach a linear-chain conditional
random field, which tags words as a secret's beginning, its inside or as
other text by their shape, the words and signs around them and the kind of
document. It adds secrets that stand in other forms; what the patterns
found always stays.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import sha512
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.chain_model import ChainModel
from clickscope.llm.tables import read_table
from clickscope.llm.words import portions

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # All of a run is taken, so asking for the length in the pattern finds the same runs.
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
TAGGED = "tagged"

TRAINING_DOCUMENTS = 10_000
WINDOWS_PER_DOCUMENT = 8
AROUND = 4
LEAST_SEEN = 3
CACHED_WORDS = 1_000_000

#: Words with the signs inside them, and what stands between words, in turn.
_PIECES = re.compile(r"\w+(?:[+/.-]+\w+)*|\W+")
_CLASSES = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("0123456789", "9")})
_RUNS = re.compile(r"(.)\1*", re.S)


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """What the patterns match: start, the kind's place in ``PATTERNS``, end, and where the secret itself starts."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), kind, match.end(), match.start(group)))
    return sorted(found)


def shape_features(word: str) -> list[str]:
    """What a word looks like: its length, the kinds of characters in it and how often they change."""
    size = f"{min(len(word), 40) // 4}"
    if not word or word.isalpha():
        case = "A" if word.isupper() else "a" if word.islower() or word.istitle() else "mixed"
        return [f"letters:{case}", f"letters:{case}:{size}"]
    classes = word[:200].translate(_CLASSES)
    digits = classes.count("9") * 4 // len(classes)
    changes = min(9, 10 * (sum(1 for _ in _RUNS.finditer(classes)) - 1) // len(classes))
    kinds = "".join(sorted(set(classes) & set("aA9+/.-_")))
    return [f"size:{size}", f"kinds:{kinds}", f"digits:{digits}:{size}", f"changes:{changes}:{size}", f"begins:{word[:4].lower()}"]


def context_features(place: str, word: str) -> list[str]:
    """What a word or the signs between two words say about a word near them."""
    return [f"{place}:{word[:20].lower()}"]


def in_other_letters(word: str) -> str:
    """A word of the same length from mixed letters and digits, as secrets of other makers are written; always the same one."""
    letters = b64encode(sha512(word.encode("utf-8", "surrogatepass")).digest()).decode().rstrip("=")
    return (letters * (len(word) // len(letters) + 1))[: len(word)]


def _split(text: str) -> tuple[list[str], list[str]]:
    """Words and what follows each, as many of one as of the other; the first word may be empty."""
    pieces = _PIECES.findall(text)
    if pieces and not (pieces[0][0].isalnum() or pieces[0][0] == "_"):
        pieces.insert(0, "")
    if len(pieces) % 2:
        pieces.append("")
    return pieces[::2], pieces[1::2]


def _document_features(numeric: float, signs: float, length: float) -> list[str]:
    """The kind of document: its share of words with digits, of gaps with more than a space, and its words' mean length."""
    return [f"numeric:{min(9, int(numeric * 20))}", f"signs:{min(9, int(signs * 10))}", f"mean:{min(15, int(length))}"]


def _has_digit(word: str) -> bool:
    return not word.isalpha() and any(c in word for c in "0123456789")


# A word's features and, by distance, those that its neighbours and gaps give it.
_NEAR = [("word-2", -2), ("word-1", -1), ("word+1", 1)]


def training_windows(text: str) -> list[tuple[list[list[str]], list[int]]]:
    """Runs of words of a text as (features of each word, tag of each): around secrets, other words with digits, and its middle.

    Those with a secret come a second time with the secret in other letters.
    """
    words, gaps = _split(text)
    if not words:
        return []
    ends = np.cumsum([len(w) + len(g) for w, g in zip(words, gaps, strict=True)])
    starts = ends - [len(w) + len(g) for w, g in zip(words, gaps, strict=True)]
    tags = np.zeros(len(words), np.int64)
    for _, _, end, value in pattern_spans(text):
        first = max(0, int(np.searchsorted(starts + [len(w) for w in words], value, side="right")))
        last = int(np.searchsorted(starts, end, side="left"))
        tags[first:last] = 2
        tags[first : first + 1] = 1
    kind = _document_features(
        float(np.mean([_has_digit(w) for w in words])), float(np.mean([g not in (" ", "") for g in gaps])), float(np.mean([len(w) for w in words]))
    )
    digits = [i for i, w in enumerate(words) if _has_digit(w) and not tags[i]]
    half = WINDOWS_PER_DOCUMENT // 2
    centres = [*np.flatnonzero(tags == 1)[:half].tolist(), *digits[: half - 1], len(words) // 2]
    windows = []
    for centre in centres:
        places = range(centre - AROUND, centre + AROUND + 1)
        features = []
        for i in places:
            if not 0 <= i < len(words):
                features.append([])
                continue
            near = [f for name, step in _NEAR if 0 <= i + step < len(words) for f in context_features(name, words[i + step])]
            near += [f"after:{gaps[i][:4]}", f"before:{gaps[i - 1][-4:]}" if i else "before:"]
            features.append([*shape_features(words[i]), *near, *kind])
        marks = [int(tags[i]) if 0 <= i < len(words) else 0 for i in places]
        windows.append((features, marks))
        if any(marks):
            other = [
                shape_features(in_other_letters(words[i])) + f[len(shape_features(words[i])) :] if mark else f
                for i, f, mark in zip(places, features, marks, strict=True)
            ]
            windows.append((other, marks))
    return windows


class _Places(dict):
    """The place of every piece of text met so far; a new one takes the next place."""

    def __missing__(self, piece: str) -> int:
        place = self[piece] = len(self)
        return place


class SecretTagger:
    """Finds secrets by a learned chain model; every distinct word is looked at once."""

    def __init__(self, numbers: dict[str, int], model: ChainModel):
        self.numbers, self.model = numbers, model
        self._forget()

    def __getstate__(self) -> dict:
        return {"numbers": self.numbers, "model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    @classmethod
    def fit(cls, windows: list[tuple[list[list[str]], list[int]]]) -> SecretTagger:
        """Learn from ``windows``; each is used a second time with its words' shapes alone, so that shape and surroundings both have to tell."""
        seen = Counter(f for features, _ in windows for token in features for f in token)
        numbers = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= LEAST_SEEN), 1)}
        width = max((len(token) for features, _ in windows for token in features), default=1)
        shapes = tuple(f"{name}:" for name in ("letters", "size", "kinds", "digits", "changes", "begins"))
        table = np.zeros((2 * len(windows), 2 * AROUND + 1, width), np.int32)
        for i, (features, _) in enumerate(windows):
            for j, token in enumerate(features):
                known = [numbers.get(f, 0) for f in token]
                table[i, j, : len(known)] = known
                alone = [numbers.get(f, 0) for f in token if f.startswith(shapes)]
                table[len(windows) + i, j, : len(alone)] = alone
        tags = np.array([t for _, t in windows], np.int64).reshape(len(windows), 2 * AROUND + 1)
        return cls(numbers, ChainModel.fit(table, np.concatenate([tags, tags]), len(numbers) + 1, 3))

    def _forget(self) -> None:
        self.words, self.gaps = _Places(), _Places()
        # By word: scores for its own tag and those of its neighbours; length and whether it has digits. By gap: likewise.
        self.word_scores, self.gap_scores = np.zeros((4, 0, 3), np.float32), np.zeros((2, 0, 3), np.float32)
        self.word_facts, self.gap_facts = np.zeros((0, 2)), np.zeros((0, 2))

    def _score(self, features: list[str]) -> np.ndarray:
        return self.model.weights[[self.numbers.get(f, 0) for f in features]].sum(axis=0)

    def _places(self, known: _Places, pieces: list[str]) -> tuple[np.ndarray, list[str]]:
        """The place of each piece, and those met for the first time."""
        before = len(known)
        places = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        return places, list(islice(known, before, None))

    def tag(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """The (start, end) of every secret the model sees in each text."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        # Two empty words before and after each text keep neighbours apart.
        split = [_split(t) for t in texts]
        sizes = np.array([len(w) + 2 for w, _ in split], np.int64)
        pad = ["", ""]
        words, new_words = self._places(self.words, [*pad, *chain.from_iterable(chain(w, pad) for w, _ in split)])
        gaps, new_gaps = self._places(self.gaps, [*pad, *chain.from_iterable(chain(g, pad) for _, g in split)])
        if new_words:
            shapes: dict[tuple[str, ...], np.ndarray] = {}
            scores = np.zeros((4, len(new_words), 3), np.float32)
            for i, w in enumerate(new_words):
                shape = tuple(shape_features(w))
                if shape not in shapes:
                    shapes[shape] = self._score(list(shape))
                scores[0, i] = shapes[shape]
                for j, (name, _) in enumerate(_NEAR, 1):
                    number = self.numbers.get(context_features(name, w)[0])
                    if number:
                        scores[j, i] = self.model.weights[number]
            self.word_scores = np.concatenate([self.word_scores, scores], axis=1)
            self.word_facts = np.concatenate([self.word_facts, [(len(w), _has_digit(w)) for w in new_words]])
        if new_gaps:
            scores = [[self._score([f"after:{g[:4]}"]) for g in new_gaps], [self._score([f"before:{g[-4:]}"]) for g in new_gaps]]
            self.gap_scores = np.concatenate([self.gap_scores, np.array(scores, np.float32)], axis=1)
            self.gap_facts = np.concatenate([self.gap_facts, [(len(g), g not in (" ", "")) for g in new_gaps]])
        edges = 2 + np.cumsum(sizes)
        firsts = edges - sizes
        scores = self.word_scores[0][words] + self.gap_scores[0][gaps]
        scores[1:] += self.gap_scores[1][gaps[:-1]]
        for j, (_, step) in enumerate(_NEAR, 1):
            near = self.word_scores[j][words]
            scores[max(0, -step) : len(scores) - max(0, step)] += near[max(0, step) :] if step > 0 else near[:step]
        if len(texts):
            columns = self.word_facts[words, 1], self.gap_facts[gaps, 1], self.word_facts[words, 0]
            facts = [np.add.reduceat(column, firsts) / np.maximum(sizes - 2, 1) for column in columns]
            kinds = [tuple(_document_features(*f)) for f in zip(*(c.tolist() for c in facts), strict=True)]
            by_kind = {k: self._score(list(k)) for k in set(kinds)}
            scores[2:] += np.repeat(np.array([by_kind[k] for k in kinds], np.float32), sizes, axis=0)
        scores[np.concatenate([[0, 1], edges - 1, edges - 2])] = [1e9, 0, 0]
        tags = self.model.decode(scores)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        hits = np.flatnonzero(tags)
        if not len(hits):
            return found
        lengths = self.word_facts[words, 0].astype(np.int64)
        spans = lengths + self.gap_facts[gaps, 0].astype(np.int64)
        starts = np.cumsum(spans) - spans
        begins = (tags[hits] == 1) | (np.diff(hits, prepend=-2) > 1)
        lasts = hits[np.append(np.flatnonzero(begins)[1:] - 1, len(hits) - 1)]
        for first, last in zip(hits[begins].tolist(), lasts.tolist(), strict=True):
            text = int(np.searchsorted(edges, first, side="right"))
            origin = starts[firsts[text]]
            found[text].append((int(starts[first] - origin), int(starts[last] + lengths[last] - origin)))
        return found


def learn_secrets(docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> SecretTagger:
    """A tagger taught by the patterns' finds in about ``most_documents`` of ``docs`` (doc_id, text), taken by the hash of their id.

    Each document gives at most ``WINDOWS_PER_DOCUMENT`` windows of a few words.
    """
    share = min(1.0, most_documents / max(1, docs.count()))
    sample = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, *w) for i, t in zip(frame["doc_id"], frame["text"].fillna(""), strict=True) for w in training_windows(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "features", "tags"])

    found = sample.mapInPandas(windows, "doc_id long, features array<array<string>>, tags array<int>").collect()
    return SecretTagger.fit(sorted((r.features, r.tags) for r in found))


def scan_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """The secrets in every text of ``docs`` (doc_id, text): doc_id and ``secrets``, (start, kind, end) in order.

    Places count code points, the end exclusive. Words that the tagger
    marks are of kind ``tagged`` and left out where a pattern found the
    same. Null and empty texts have none.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("")
            for rows in portions(texts):
                some = texts.iloc[rows].tolist()
                secrets = []
                for text, tagged in zip(some, tagger.tag(some), strict=True):
                    fixed = pattern_spans(text)
                    more = [(a, len(PATTERNS), b) for a, b in tagged if not any(a < end and start < b for start, _, end, _ in fixed)]
                    found = sorted([*((start, kind, end) for start, kind, end, _ in fixed), *more])
                    secrets.append([{"start": a, "kind": ([p[0] for p in PATTERNS] + [TAGGED])[k], "end": b} for a, k, b in found])
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[rows].to_numpy(), "secrets": secrets})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, secrets array<struct<start:int,kind:string,end:int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents: how many of each pattern, a hash of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, learn_secrets(docs))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    return found.select(
        "doc_id",
        *(number(kind) for kind, *_ in PATTERNS),
        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
