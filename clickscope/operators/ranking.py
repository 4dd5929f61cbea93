"""Top-n helpers.

Per-group limits are written as ``row_number``/``rank`` filters so that
Spark plans a ``WindowGroupLimit``: each task keeps only its local top n
per group before the shuffle, so a hot group never ships all its rows to
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Global top n rows (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """At most n rows per group, the first n by ``order``; ties must be broken by ``order``."""
    if not keys:
        ranked = df.orderBy(*order).limit(n)
        if rank_col:
            ranked = ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return ranked
    w = Window.partitionBy(*keys).orderBy(*order)
    col = rank_col or "_rn"
    out = df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= n)
    return out if rank_col else out.drop(col)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """Every row whose rank (1 + rows strictly ahead) is at most n; ties may exceed n rows.

    ``keys`` must not be empty: a rank over the whole frame would need all
    rows in one task.
    """
    if not keys:
        raise ValueError("top_n_with_ties needs group keys")
    w = Window.partitionBy(*keys).orderBy(*order)
    col = rank_col or "_rank"
    out = df.withColumn(col, F.rank().over(w)).where(F.col(col) <= n)
    return out if rank_col else out.drop(col)
