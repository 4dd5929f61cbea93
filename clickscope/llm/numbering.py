"""Gapless row numbers inside groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def number_rows(
    rows: DataFrame, group: list[str], unique: str, group_rows: Column, name: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each ``group``, without gaps.

    ``group_rows`` is the number of rows of the row's group. A group of
    more than ``rows_per_bucket`` rows is dealt by the hash of ``unique``
    into buckets that are numbered separately; a bucket's numbers start
    where those of the buckets before it end. Only the counts of such
    buckets are gathered: one small row for every 20,000 input rows.
    Rows with equal ``unique`` are numbered next to each other in any
    order. Group columns must not be null.
    """
    buckets = F.greatest(F.lit(1), F.ceil(group_rows / F.lit(rows_per_bucket)))
    dealt = rows.withColumn("_buckets", buckets).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.lit(11), F.col(unique)), F.col("_buckets"))
    )
    counts = dealt.where(F.col("_buckets") > 1).groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(unique)
    return (
        dealt.join(starts, [*group, "_bucket"], "left")
        .withColumn(name, (F.row_number().over(inside) - 1 + F.coalesce("_start", F.lit(0))).cast("long"))
        .drop("_buckets", "_bucket", "_start")
    )
