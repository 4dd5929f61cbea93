"""Writers: partitioned files, catalog tables and JDBC report tables.

Hosts, credentials and locations are arguments; nothing here reads a
configuration file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.work import Rounds


def spread_by_date(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each date (and ``keys``) together, in as many even tasks as its size asks for."""
    return df.hint("rebalance", *(F.col(c) for c in (*keys, "date")))


def write_partitioned(df: DataFrame, path: str, spread: bool = True) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``date``; rows that already lie by date needn't be spread."""
    (spread_by_date(df) if spread else df).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)


def replace_date_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the date partitions present in ``df``; every other date stays as stored.

    Rerunning with the same rows rewrites the same partitions with the same
    content, so the load can be retried safely.
    """
    spread_by_date(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def replace_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Drop and rewrite catalog table ``name`` with ``df`` (at ``location`` when given)."""
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh folder in the warehouse for the next contents of a catalog table; earlier ones are left to the caller's retention policy."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clickscope/{name}-{uuid.uuid4().hex}"


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Recreate ``table`` over JDBC with the rows of ``df``."""
    df.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def jdbc_truncate_load(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: dict | None = None,
    batch_size: int = 1000,
) -> None:
    """Empty ``table`` keeping its definition, then insert ``df``'s rows by position.

    The writer matches columns by name, so ``df``'s columns are renamed to
    the target's ``columns`` in order first.
    """
    if len(columns) != len(df.columns):
        raise ValueError(f"{table} has {len(columns)} columns, the rows have {len(df.columns)}")
    renamed = df.toDF(*columns)
    renamed.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size).jdbc(
        url, table, properties=properties or {}
    )


# How each offline report is stored: truncate-and-insert keeps the table's
# definition, overwrite recreates the table.
REPORT_MODES = {
    "category_top10": "truncate",
    "page_conversion_rate": "truncate",
    "category_top10_session_count": "overwrite",
    "area_click_top10": "overwrite",
    "rejected_requests": "overwrite",
}


def store_report(name: str, df: DataFrame) -> DataFrame:
    """Store a report in its catalog table and return its rows, which later runs leave alone.

    A table that keeps its definition is emptied and filled by position;
    the others, and a table that doesn't exist yet, are written anew.
    """
    spark = df.sparkSession
    df = Rounds(spark, name).save(df)
    if REPORT_MODES[name] == "truncate" and spark.catalog.tableExists(name):
        df.write.insertInto(name, overwrite=True)
    else:
        replace_table(df, name, table_location(spark, name))
    return df


def jdbc_report_sink(
    url: str,
    properties: dict | None = None,
    target_columns: dict[str, Sequence[str]] | None = None,
) -> Callable[[str, DataFrame], None]:
    """A sink for :func:`clickscope.plans.requests.run_offline_tasks` that stores reports over JDBC.

    ``target_columns`` gives, per truncated table, the target's column
    names in order when they differ from the report's.
    """
    targets = target_columns or {}

    def sink(name: str, df: DataFrame) -> None:
        if REPORT_MODES[name] == "truncate":
            jdbc_truncate_load(df, url, name, targets.get(name, df.columns), properties)
        else:
            jdbc_overwrite(df, url, name, properties)

    return sink
