"""Hierarchies given by each row's parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources import work


def with_ancestors(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """Every node with itself and each node above it: node, ancestor.

    Parents that are NULL or no node end a chain, and chains that run in a
    circle end where they began. Each round doubles the number of steps
    covered, so it takes as many rounds as the logarithm of the depth.
    """
    rounds = work.Rounds(parents.sparkSession, "hierarchy")
    nodes = parents.select(F.col(node).alias("node")).where("node IS NOT NULL").distinct()
    steps = parents.select(F.col(node).alias("node"), F.col(parent).alias("ancestor"))
    steps = steps.join(nodes.select(F.col("node").alias("ancestor")), "ancestor", "left_semi")
    reached = rounds.save(nodes.select("node", F.col("node").alias("ancestor")).unionByName(steps).distinct())
    pairs = reached.count()
    while True:
        onward = reached.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("further"))
        # Every node reaches itself, so going on from there keeps what was reached.
        reached = rounds.save(reached.join(onward, "ancestor").select("node", F.col("further").alias("ancestor")).distinct())
        before, pairs = pairs, reached.count()
        if pairs == before:
            return reached
