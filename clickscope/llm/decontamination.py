"""Finding benchmark passages in training documents by spaced seeds.

A spaced seed hashes the words of a window at the places of a fixed mask
and ignores the others, so a passage is still found when words at ignored
places were changed. Seeds of benchmark and documents are joined, and
around every hit the whole passage is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.slots import may_hold, slot_flags, slots_for
from clickscope.llm.tables import read_table, saved
from clickscope.llm.words import mixed, portions, word_hashes

#: Places of a window that a seed reads (1) and ignores (0).
MASKS = ("111010010111", "110110011011", "101101101101", "11111111")
SIMILARITY = 0.8
LEAST_WORDS = 12
#: Words that a seed reads: fewer in common at one offset may be chance.
SEED_WORDS = 8


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed of every window of ``words``."""
    found = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for i, read in enumerate(mask):
        if read == "1":
            found += mixed(words[i : i + len(found)] + np.uint64(i + 1))
    return mixed(found + np.uint64(int(mask, 2)))


def find_seeds(texts: DataFrame, name: str, wanted: np.ndarray | None = None, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Seeds of every text: ``name``, seed, place (of the window's first word).

    With ``wanted``, flags by slot, only seeds whose slot is set.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in portions(frame["text"]):
                words, counts = word_hashes(frame["text"].iloc[rows].tolist(), alphanumeric=True)
                ends = np.cumsum(counts)
                text = np.repeat(np.arange(len(counts)), counts)
                ids = frame[name].iloc[rows].to_numpy()
                for mask in masks:
                    seeds = seed_hashes(words, mask)
                    inside = ends[text[: len(seeds)]] - np.arange(len(seeds)) >= len(mask)
                    if wanted is not None:
                        inside &= may_hold(wanted, seeds)
                    at = np.flatnonzero(inside)
                    place = at - (ends - counts)[text[at]]
                    yield pd.DataFrame({name: ids[text[at]], "seed": seeds[at].view(np.int64), "place": place})

    return texts.select(name, F.col("text")).where("text IS NOT NULL").mapInPandas(find, f"{name} long, seed long, place long")


def find_short_items(docs: DataFrame, items: DataFrame, least_words: int) -> DataFrame | None:
    """Items of fewer than ``least_words`` words that a document holds word for word, or None without such items.

    A seed that reads all words of an item stands for the whole item.
    """

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item_id, text in zip(frame["item_id"], frame["text"], strict=True):
                words, _ = word_hashes([text], alphanumeric=True)
                if 0 < len(words) < least_words:
                    rows.append((item_id, seed_hashes(words, "1" * len(words)).view(np.int64)[0], len(words)))
            yield pd.DataFrame(rows, columns=["item_id", "seed", "item_words"])

    rounds = saved(docs.sparkSession, "short_items")
    short = rounds.save(items.where("text IS NOT NULL").mapInPandas(whole, "item_id long, seed long, item_words long"))
    lengths = [r.item_words for r in short.select("item_words").distinct().collect()]
    if not lengths:
        return None
    wanted = slot_flags(short, "seed", slots_for(short.count()))
    held = find_seeds(docs, "doc_id", wanted, tuple("1" * n for n in lengths)).select("doc_id", "seed").distinct()
    return held.join(short, "seed").select("doc_id", "item_id", F.col("item_words").alias("matched_words"), "item_words")


def agreeing_stretches(same: np.ndarray) -> Iterator[slice]:
    """The stretches of ``same``, flags by word, that agree in at least SIMILARITY of their words from any end inwards.

    The one with most in common comes first, then those beside it; none has
    fewer than SEED_WORDS words in common.
    """
    open_parts = [(0, len(same))]
    while open_parts:
        first, last = open_parts.pop()
        worth = np.concatenate([[0.0], np.cumsum(np.where(same[first:last], 1 - SIMILARITY, -SIMILARITY))])
        end = int(np.argmax(worth - np.minimum.accumulate(worth)))
        begin = int(np.argmin(worth[: end + 1]))
        if same[first + begin : first + end].sum() >= SEED_WORDS:
            yield slice(first + begin, first + end)
            open_parts += [(first, first + begin), (first + end, last)]


def compare_passage(document: np.ndarray, item: np.ndarray, starts: list[int]) -> tuple[int, int]:
    """How many words of ``item`` agree with ``document`` when laid over it at all of ``starts``, and in one stretch at most."""
    agreeing, longest = np.zeros(len(item), bool), 0
    for start in starts:
        first, last = max(0, -start), min(len(item), len(document) - start)
        same = item[first:last] == document[start + first : start + last]
        if same.sum() >= SIMILARITY * len(item):
            agreeing[first:last] |= same
        for stretch in agreeing_stretches(same):
            agreeing[first:last][stretch] |= same[stretch]
            longest = max(longest, int(same[stretch].sum()))
    return int(agreeing.sum()), longest


def find_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Benchmark passages inside documents: doc_id, item_id, matched_words, item_words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A passage
    counts when a stretch of it agrees in at least ``least_words`` words,
    however long the item is. Shorter stretches, as words put in or left out
    make them, count when they add up to as many words and half of the item,
    and an item counts when ``SIMILARITY`` of its words agree at one place.
    Items of fewer than ``least_words`` words count when a document holds
    them word for word. Null texts hold nothing.
    """
    spark = docs.sparkSession
    rounds = saved(spark, "passages")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    seeds = rounds.save(find_seeds(items, "item_id"))
    wanted = slot_flags(seeds, "seed", slots_for(seeds.count()))
    hits = find_seeds(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", wanted)
    aligned = rounds.save(
        hits.join(seeds.withColumnRenamed("place", "offset"), "seed")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set(F.col("place") - F.col("offset")).alias("starts"))
    )
    laid = aligned.join(items.select("item_id", F.col("text").alias("item")), "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "starts", "item")).alias("places")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, places in zip(frame["doc_id"], frame["text"], frame["places"], strict=True):
                document, _ = word_hashes([text], alphanumeric=True)
                for place in places:
                    item, _ = word_hashes([place["item"]], alphanumeric=True)
                    matched, longest = compare_passage(document, item, place["starts"])
                    enough = min(max(least_words, len(item) / 2), SIMILARITY * len(item))
                    if longest >= least_words or matched >= enough:
                        rows.append((doc_id, place["item_id"], matched, len(item)))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "matched_words", "item_words"])

    compared = docs.select("doc_id", "text").join(laid, "doc_id").mapInPandas(
        compare, "doc_id long, item_id long, matched_words long, item_words long"
    )
    found = compared.groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"), F.first("item_words").alias("item_words"))
    short = find_short_items(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), items, least_words)
    return found if short is None else found.unionByName(short)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
