"""Reading the text tables and saving intermediate tables of a run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources.work import Rounds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, read by Spark (any file system Spark knows)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(spark: SparkSession, name: str) -> Rounds:
    """Tables of one run under the shared checkpoint folder; reading them back survives lost executors."""
    return Rounds(spark, name)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it ends, not when the driver next collects its garbage.

    For jobs that save a table after each large shuffle and read no
    shuffle twice. The session's own setting returns afterwards.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
