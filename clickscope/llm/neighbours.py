"""Nearest neighbours by inner product: sharded proximity graphs, searched in blocks of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.files import read_file, whole_file
from clickscope.llm.proximity_graph import ProximityGraph
from clickscope.llm.tables import read_table, saved

LEAST_SHARDS = 16
ROWS_PER_SHARD = 20_000
QUERIES_PER_BLOCK = 50_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) that can take part, with ``_key``, the same for equal vectors.

    Left out are vectors that are null, zero, or hold a null or non-finite
    component, and those of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    lengths = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    key = F.concat_ws(":", F.xxhash64(F.lit(1), "embedding"), F.xxhash64(F.lit(2), "embedding"))
    return sound.where(F.size("embedding") == (lengths.n if lengths else 0)).withColumn("_key", key)


def by_length(vectors: DataFrame, shards: int) -> Column:
    """The shard of each row of ``vectors`` (_key, embedding): shards hold equally many vectors of similar length.

    Large inner products come from long vectors, whatever their direction,
    and a graph only leads to them if its vectors are about equally long.
    Where many share one length, their hash deals them to the shards it spans.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    cuts = vectors.select(length.alias("length")).approxQuantile("length", [i / shards for i in range(1, shards)], 0.1 / shards)
    limits = F.array(*map(F.lit, cuts)).cast("array<double>")
    below = F.size(F.filter(limits, lambda cut: cut < length))
    reached = F.size(F.filter(limits, lambda cut: cut <= length))
    return (below + F.pmod(F.xxhash64("_key"), reached - below + 1)).cast("int")


def build_index(distinct: DataFrame, folder: str, shards: int) -> list[int]:
    """Write one graph per shard of ``distinct`` (_key, embedding) under ``folder``; returns the shards that hold any."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if not rows:
            return
        frame = pd.concat(rows).sort_values("_key", ignore_index=True)
        graph = ProximityGraph.build(np.stack(frame["embedding"].to_numpy()).astype(np.float32))
        shard = int(frame["shard"].iloc[0])
        with whole_file(folder, f"shard-{shard}.npz") as out:
            np.savez(
                _Sequential(out),
                keys=frame["_key"].to_numpy(dtype="U48"),
                vectors=graph.vectors,
                neighbours=graph.neighbours,
                entry=graph.entry,
            )
        yield pd.DataFrame({"shard": [shard]})

    dealt = distinct.withColumn("shard", by_length(distinct, shards))
    written = dealt.repartitionById(shards, F.col("shard")).mapInPandas(build, "shard int")
    return sorted(r.shard for r in written.collect())


class _Sequential:
    """A write-only file for savez, which must not try to seek in it."""

    def __init__(self, out):
        self.write, self.flush = out.write, out.flush

    def read(self, *_):
        raise OSError("write only")

    def seekable(self) -> bool:
        return False


def search_index(queries: DataFrame, folder: str, shards: list[int], count: int) -> DataFrame:
    """The best ``count`` vectors of each of ``shards`` for each of ``queries`` (_key, embedding): query, _key, score."""
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph, keys, loaded = None, None, None
        for frame in frames:
            for shard, some in frame.groupby("shard"):
                if shard != loaded:
                    with read_file(folder, f"shard-{shard}.npz") as file, np.load(file) as data:
                        graph = ProximityGraph(data["vectors"], data["neighbours"], int(data["entry"]))
                        keys, loaded = data["keys"], shard
                found, scores = graph.search(np.stack(some["embedding"].to_numpy()).astype(np.float32), count)
                kept = found >= 0
                yield pd.DataFrame({
                    "query": np.repeat(some["_key"].to_numpy(), kept.sum(axis=1)),
                    "_key": keys[found[kept]],
                    "score": scores[kept],
                })

    if not shards:
        return queries.sparkSession.createDataFrame([], "query string, _key string, score double")
    dealt = queries.select("_key", "embedding", F.posexplode(F.lit(shards)).alias("turn", "shard"))
    place = F.col("turn") * blocks + F.pmod(F.xxhash64("_key"), F.lit(blocks)).cast("int")
    return dealt.repartitionById(len(shards) * blocks, place).mapInPandas(search, "query string, _key string, score double")


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 20) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the other rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id. Equal vectors are indexed once, with the few smallest ids that
    a result could need, so large groups of copies cost nothing more. An
    empty table, or one without usable queries, gives an empty result.
    """
    spark = vectors.sparkSession
    rounds = saved(spark, "neighbours")
    usable = rounds.save(usable_vectors(vectors))
    needed = neighbours + 1
    by_key = Window.partitionBy("_key").orderBy("vec_id")
    first = usable.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= needed)
    distinct = rounds.save(
        first.groupBy("_key").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    shards = max(LEAST_SHARDS, -(-distinct.count() // ROWS_PER_SHARD))
    folder = f"{rounds.root}/graphs"
    filled = build_index(distinct.select("_key", "embedding"), folder, shards)
    asking = usable.where(is_query).select("vec_id", "_key")
    questions = distinct.join(asking.select("_key").distinct(), "_key", "left_semi").select("_key", "embedding")
    found = rounds.save(search_index(questions, folder, filled, needed))
    named = found.join(distinct.select("_key", "ids"), "_key").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (
        named.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= needed)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("_key").alias("query"))
        .join(best, "query")
        .select("query_id", F.posexplode(others).alias("position", "found"))
        .select("query_id", (F.col("position") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
