"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.tables import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id of ``links`` (a, b: long) the smallest id reachable: id, component.

    Every round gives an id the smallest component among its neighbours
    and then that component's own, which halves the longest chains. Rounds
    are saved, so neither plans nor lost work pile up.
    """
    rounds = saved(links.sparkSession, "components")
    both = rounds.save(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    known = rounds.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        nearest = both.join(known.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("nearest")
        )
        lower = known.join(nearest, "id").select("id", F.col("component").alias("old"), F.least("component", "nearest").alias("low"))
        jump = known.select(F.col("id").alias("low"), F.col("component").alias("lower"))
        moved = rounds.save(lower.join(jump, "low", "left").select("id", "old", F.least("low", F.coalesce("lower", "low")).alias("component")))
        known = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return known
