"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton over folded text.

Folding lower-cases letters, strips accents and invisible characters, turns
look-alike letters of other scripts and digits that stand for letters into
plain ones, and every other character into a space. The lexicon holds word beginnings and whole
words that labelled toxic texts use far more often than others, each with
a weight; phrases of clean texts that contain one are exceptions. The
weight found, in total and by the text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.tables import read_table, saved

#: Letters of other scripts that look like Latin ones, and digits and signs that stand for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁһԛԝαεικνορτυχ0134578@$", "abekmhopctyxijsdhqwaeikvoptuxoieastbas", strict=True))
#: Categories of characters that change how others look or show nothing: marks and format characters.
INVISIBLE = ("Mn", "Me", "Cf")
TRAINING_DOCUMENTS = 40_000
LEAST_DOCUMENTS = 8
LEAST_WEIGHT = 1.5
SHORTEST = 4
LONGEST_BEGINNING = 40
THRESHOLD = 0.3


class _Folding(dict):
    """A translation table that works out each character when it is first met."""

    def __missing__(self, code: int) -> str:
        parts = [LOOKALIKES.get(c, c) for c in unicodedata.normalize("NFKD", chr(code).lower()) if unicodedata.category(c) not in INVISIBLE]
        self[code] = "".join(c if c.isalpha() else " " for c in parts)
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Folded words, each behind one space, and a space at the end."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights of word beginnings (`` idio``) and whole words (`` idiot ``), and phrases in which they don't count."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions}

    def matches(self, folded: str) -> dict[int, float]:
        """The heaviest entry at each word of ``folded`` that has one, by the word's place, without excepted words."""
        found: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        if not self.weights:
            return found
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif weight > found.get(start, 0.0):
                found[start] = weight
        if spared:
            return {s: w for s, w in found.items() if not any(a <= s < b for a, b in spared)}
        return found

    def measure(self, text: str) -> tuple[float, float]:
        """The weight found in a text: its logarithm in total, and its share of the words."""
        folded = fold(text)
        total = sum(self.matches(folded).values())
        return float(np.log1p(total)), total / max(1, folded.count(" ") - 1)


def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each word stands."""
    for frame in frames:
        for i in range(0, len(frame), 1_000):
            rows = frame.iloc[i : i + 1_000]
            counts = [Counter(), Counter()]
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                counts[int(toxic)].update(set(fold(text).split()))
            words = list(counts[0] | counts[1])
            yield pd.DataFrame({"word": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]})


def learn_lexicon(training: DataFrame) -> Lexicon:
    """A lexicon from ``training`` (text, toxic 0 or 1).

    An entry's weight is the logarithm of how many times more often toxic
    texts use it, less two standard errors. Words are counted once a text
    and summed over the words that share a beginning, of up to
    ``LONGEST_BEGINNING`` letters. A word's entry is dropped where a shorter
    beginning weighs as much.
    """
    totals = {r.toxic: r.n for r in training.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return Lexicon({})
    words = training.mapInPandas(_word_counts, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    beginning = F.concat(F.lit(" "), F.substring("word", 1, LONGEST_BEGINNING))
    lengths = F.when(F.length(beginning) > SHORTEST, F.sequence(F.lit(SHORTEST + 1), F.length(beginning))).otherwise(F.array().cast("array<int>"))
    entries = F.concat(F.transform(lengths, lambda n: F.substring(beginning, F.lit(1), n)), F.array(F.concat(F.lit(" "), "word", F.lit(" "))))
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    weight = F.log(toxic / (totals[1] + 1)) - F.log(clean / (totals[0] + 1)) - 2 * F.sqrt(1 / toxic + 1 / clean)
    found = (
        words.select("clean", "toxic", F.explode(entries).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("weight", weight)
        .where(F.col("weight") >= LEAST_WEIGHT)
        .collect()
    )
    # Of beginnings that stand in the same texts the longest says most exactly what was learned.
    counts = {r.entry: (r.toxic, r.clean) for r in found}
    extended = {e[:-1] for e, n in counts.items() if counts.get(e[:-1]) == n}
    weights: dict[str, float] = {}
    for row in sorted((r for r in found if r.entry not in extended), key=lambda r: (len(r.entry), r.entry)):
        if row.weight > 1.05 * max((weights.get(row.entry[:i], 0.0) for i in range(2, len(row.entry))), default=0.0):
            weights[row.entry] = row.weight
    return Lexicon(weights)


def learn_exceptions(training: DataFrame, lexicon: Lexicon) -> Lexicon:
    """``lexicon`` with the phrases of a matched word and a neighbour that several clean texts use and no toxic one does."""

    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                folded = fold(text)
                found = set()
                for start in lexicon.matches(folded):
                    end = folded.index(" ", start + 1)
                    found.add(folded[folded.rfind(" ", 0, start) if start else 0 : end + 1])
                    found.add(folded[start : folded.find(" ", end + 1) + 1 or end + 1])
                rows += [(phrase, int(toxic)) for phrase in found if phrase.count(" ") == 3]
            yield pd.DataFrame(rows, columns=["phrase", "toxic"]).astype({"toxic": "int64"})

    common = training.mapInPandas(phrases, "phrase string, toxic long").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")
    )
    found = common.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("toxic") == 0))
    return Lexicon(lexicon.weights, frozenset(r.phrase for r in found.collect()))


def _fit(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly penalised logistic model, the constant first."""
    x = np.column_stack([np.ones(len(measures)), measures])
    coefficients = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        step = np.linalg.solve(slope, x.T @ (toxic - chance) - 0.1 * coefficients)
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


@dataclass
class ToxicityModel:
    """A lexicon and how what it finds turns into a probability."""

    lexicon: Lexicon
    coefficients: tuple[float, ...]

    def score(self, texts: list[str]) -> np.ndarray:
        measures = np.array([self.lexicon.measure(t) for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-(self.coefficients[0] + measures @ np.array(self.coefficients[1:]))))


def learn_toxicity(training: DataFrame) -> ToxicityModel:
    """Learn from ``training`` (text, toxic), a saved table that is read several times.

    Without both labels present every text scores 0.
    """
    sample = training.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    lexicon = learn_lexicon(sample)
    if not lexicon.weights:
        return ToxicityModel(lexicon, (-30.0, 0.0, 0.0))
    lexicon = learn_exceptions(sample, lexicon)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([lexicon.measure(t) for t in frame["text"]], columns=["total", "share"], dtype=float)
            yield found.assign(toxic=frame["toxic"].to_numpy())

    measured = sample.mapInPandas(measure, "total double, share double, toxic int").toPandas().sort_values(["total", "share", "toxic"])
    return ToxicityModel(lexicon, tuple(_fit(measured[["total", "share"]].to_numpy(), measured["toxic"].to_numpy())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity ``score`` (0 to 1) of every document; null and empty texts score as texts without a match."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(frame["text"].fillna("").tolist())})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def labelled_documents(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A saved sample of the documents with a toxic label that aren't held out: doc_id, text, toxic.

    About ``most`` labels are taken by the hash of their id before they meet
    the texts, so only the sampled texts are moved.
    """
    taught = labels.where(~held_out).where("toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, most / max(1, taught.count()))
    taught = taught.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return saved(docs.sparkSession, "toxicity").save(docs.select("doc_id", "text").join(F.broadcast(taught), "doc_id"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels"), is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
