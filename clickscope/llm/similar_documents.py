"""Groups of near copies: an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough share a member among the first few of
each, in any order of all members that both use: their prefixes. Documents
are first set aside while their rarest shingles, which no other document
has, fill their prefix; what remains is grouped by shared prefix shingles,
rarest first. Within a group, a document is compared with those alone that
share a prefix shingle with it under each of several other orders too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.components import smallest_reachable
from clickscope.llm.tables import read_table, saved
from clickscope.llm.words import mixed, portions, shingle_sets

ORDERS = 3
FIRST_SHARE = 4
BLOCK = 4_000


def prefix_length(n: int | np.ndarray | Column, percent: int):
    """How many members of a set of ``n`` must be looked at to meet every set at least ``percent`` similar."""
    return n - (n * percent + 99) // 100 + 1 if not isinstance(n, Column) else n - F.floor((n * percent + 99) / 100) + 1


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and ``key``, equal for documents with equal sets (null for an empty one)."""

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("")
            for rows in portions(texts):
                sets = shingle_sets(texts.iloc[rows].tolist(), words)
                keys = [f"{int(s.sum()):x}.{int(mixed(s).sum()):x}" if len(s) else None for s in sets]
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[rows].to_numpy(), "n_shingles": [len(s) for s in sets], "key": keys})

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, n_shingles long, key string")


def list_shingles(docs: DataFrame, words: int, share: int = 1) -> DataFrame:
    """One row per document and shingle (doc_id, shingle), of every ``share``-th shingle by hash."""

    def explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in portions(frame["text"]):
                sets = [s[s % np.uint64(share) == 0] for s in shingle_sets(frame["text"].iloc[rows].tolist(), words)]
                ids = np.repeat(frame["doc_id"].iloc[rows].to_numpy(), [len(s) for s in sets])
                yield pd.DataFrame({"doc_id": ids, "shingle": np.concatenate(sets).view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(explode, "doc_id long, shingle long")


def _within_reach(listed: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The documents of ``sizes`` whose prefix isn't filled by shingles that no other document has: doc_id, n_shingles, own."""
    alone = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    own = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    counted = sizes.join(own, "doc_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    return counted.where(F.col("own") < prefix_length(F.col("n_shingles"), percent)).select("doc_id", "n_shingles", "own")


def link_block(ids: np.ndarray, sets: list[np.ndarray], percent: int, orders: int = ORDERS) -> np.ndarray:
    """For each document the first one (by position) that chains of similar documents lead to.

    A search spreads from document to document and only looks at those not
    reached yet. It compares full sets only where the prefixes meet under
    every order.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    members, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    full = [numbers[e - n : e] for e, n in zip(ends, sizes, strict=True)]
    heads = []
    for order in range(orders):
        rank = mixed(members + np.uint64(order + 1))
        heads.append([s[np.argsort(rank[s])[: prefix_length(len(s), percent)]] for s in full])
    roots = np.full(len(sets), -1)
    flags = np.zeros(len(members), bool)

    def shared(one: np.ndarray, many: list[np.ndarray]) -> np.ndarray:
        flags[one] = True
        lengths = np.array([len(m) for m in many])
        found = np.add.reduceat(flags[np.concatenate(many)].astype(np.int64), np.cumsum(lengths) - lengths)
        flags[one] = False
        return found

    for start in np.argsort(ids, kind="stable"):
        if roots[start] >= 0:
            continue
        roots[start], reached = start, [start]
        while reached:
            i = reached.pop()
            near = np.flatnonzero((roots < 0) & (sizes * 100 >= sizes[i] * percent) & (sizes * percent <= sizes[i] * 100))
            for head in heads:
                if len(near):
                    near = near[shared(head[i], [head[j] for j in near]) > 0]
            if len(near):
                common = shared(full[i], [full[j] for j in near])
                near = near[common * 100 >= (sizes[i] + sizes[near] - common) * percent]
                roots[near] = start
                reached += near.tolist()
    return roots


def _link_groups(grouped: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each group of ``grouped`` (doc_id, text, group, members).

    A group of more than BLOCK documents is cut into blocks, and every pair
    of blocks is compared in a task of its own.
    """

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [s for rows in portions(frame["text"]) for s in shingle_sets(frame["text"].iloc[rows].tolist(), words)]
        ids = frame["doc_id"].to_numpy()
        roots = link_block(ids, sets, percent)
        return pd.DataFrame({"a": ids, "b": ids[roots]})[roots != np.arange(len(ids))]

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = grouped.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return paired.select("doc_id", "text", "group", low, high).groupBy("group", "low", "high").applyInPandas(link, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their sets of runs of ``words`` words
    have a Jaccard similarity of at least ``percent``; a group is all that
    links lead to, named by its smallest doc_id. Null and empty texts, and
    texts without words, are alone. Documents with equal sets are joined
    first and then stand as one.
    """
    spark = docs.sparkSession
    rounds = saved(spark, "similar")
    described = rounds.save(describe_sets(docs, words))
    classes = described.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"))
    classes = rounds.save(classes)
    sizes = classes.select(F.col("first").alias("doc_id"), "n_shingles")
    texts = docs.select("doc_id", "text")
    left = rounds.save(_within_reach(list_shingles(texts.join(sizes, "doc_id", "left_semi"), words, FIRST_SHARE), sizes, percent))
    remaining = rounds.save(texts.join(left, "doc_id", "left_semi"))
    listed = rounds.save(list_shingles(remaining, words))
    close = rounds.save(_within_reach(listed, left.select("doc_id", "n_shingles"), percent))
    # The rest of each prefix: the rarest shingles that other remaining documents have as well.
    frequent = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = listed.join(close, "doc_id").join(frequent, "shingle").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rarest"),
        F.first(prefix_length(F.col("n_shingles"), percent) - F.col("own")).cast("int").alias("places"),
    )
    prefixes = rounds.save(ranked.select("doc_id", F.explode(F.slice("rarest", F.lit(1), F.col("places"))).alias("x")).select("doc_id", "x.shingle"))
    hubs = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle", "b")
    together = smallest_reachable(prefixes.join(hubs, "shingle").select(F.col("doc_id").alias("a"), "b").where("a != b"))
    members = together.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    grouped = (
        remaining.join(together.withColumnRenamed("id", "doc_id"), "doc_id")
        .join(members, "component")
        .select("doc_id", "text", F.col("component").alias("group"), "members")
    )
    found = smallest_reachable(rounds.save(_link_groups(grouped, words, percent)))
    named = classes.join(found, F.col("first") == F.col("id"), "left").select("key", F.coalesce("component", "first").alias("component_id"))
    return described.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by three-word shingles that are at least 90 percent the same."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
