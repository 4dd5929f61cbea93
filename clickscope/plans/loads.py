"""Loading jobs: the date-partitioned action table, the dimension tables and the stored ad counters.

Each job writes under a location it is given (or a fresh folder under the
session's checkpoint folder when run over a data folder) and reads its
result back, so what it returns is what a later reader sees.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.columns import TIME_TEXT_PATTERN
from clickscope.sources import work
from clickscope.sources.tables import ACTION_COLUMNS, USER_VISIT_ACTION, scan_table
from clickscope.sources.writers import replace_table, spread_by_date, table_location
from clickscope.streaming import keyed

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A wall-clock time of day, 00:00:00 to 23:59:59.
CLOCK_TEXT = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Reasons an action row is quarantined, in the order the checks are made.
BAD_DATE = "bad_date"
BAD_ACTION_TIME = "bad_action_time"
NO_SESSION = "no_session"
NO_USER = "no_user"


def action_reject_reason() -> F.Column:
    """Why an action row breaks the table's schema, or NULL when it fits."""
    d, t = F.col("date"), F.col("action_time")
    date_ok = d.rlike(DATE_TEXT) & d.try_cast("date").isNotNull()
    # Checked as text and calendar date, so no session time zone (and no
    # daylight-saving gap) decides whether a time exists.
    time_ok = (
        t.rlike(TIME_TEXT_PATTERN)
        & F.substring(t, 1, 10).try_cast("date").isNotNull()
        & F.substring(t, 12, 8).rlike(CLOCK_TEXT)
    )
    return (
        F.when(~F.coalesce(date_ok, F.lit(False)), F.lit(BAD_DATE))
        .when(~F.coalesce(time_ok, F.lit(False)), F.lit(BAD_ACTION_TIME))
        .when(F.col("session_id").isNull(), F.lit(NO_SESSION))
        .when(F.col("user_id").isNull(), F.lit(NO_USER))
    )


def read_action_table(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned action table at ``path``, columns in their declared order."""
    return spark.read.schema(USER_VISIT_ACTION).parquet(path).select(*ACTION_COLUMNS)


def load_actions(raw: DataFrame, root: str) -> tuple[str, str]:
    """Replace the action table under ``root`` with the rows of ``raw``; quarantine rows that break it.

    One pass over the input writes both, partitioned by status and date:
    kept rows under ``<root>/status=ok`` (the table, partitioned by date;
    its ``reason`` column is empty) and rejected rows with their reason
    under ``<root>/status=rejected``. Rows are kept exactly, repeats
    included. Returns (table path, rejects path).
    """
    reason = action_reject_reason()
    checked = raw.select(
        *ACTION_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    )
    writer = spread_by_date(checked, "status").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("status", "date").parquet(root)
    return f"{root}/status=ok", f"{root}/status=rejected"


def read_rejected_actions(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined action rows with their reason."""
    schema = T.StructType([*USER_VISIT_ACTION.fields, T.StructField("reason", T.StringType())])
    if not keyed.path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*ACTION_COLUMNS, "reason")
    return spark.read.schema(schema).parquet(path).select(*ACTION_COLUMNS, "reason")


def load_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data folder's action rows into a fresh date-partitioned table and read it back."""
    table, _ = load_actions(scan_table(spark, data_dir, "user_visit_action"), work.new_work_dir(spark, "action_table"))
    return read_action_table(spark, table)


# Reference SQL (DuckDB): the rows the action-table load keeps.
LOAD_ACTION_LOG_SQL = """
SELECT * FROM user_visit_action
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
  AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND try_cast(substr(action_time, 1, 10) AS DATE) IS NOT NULL
  AND session_id IS NOT NULL AND user_id IS NOT NULL
"""


DIMENSIONS = ("user_info", "city_info", "product_info")


def replace_dimensions(spark: SparkSession, data_dir: str, location_root: str | None = None) -> DataFrame:
    """Replace the catalog tables user_info, city_info and product_info with the folder's rows.

    Rows are written unchanged under their declared schemas. Returns
    (table_name, row_count) read back from the catalog tables.
    """
    for name in DIMENSIONS:
        location = f"{location_root}/{name}" if location_root else table_location(spark, name)
        replace_table(scan_table(spark, data_dir, name), name, location)
    counts = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, counts)


def replace_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three dimension tables from a data folder; one row count per table."""
    return replace_dimensions(spark, data_dir)


# ---------------------------------------------------------------- stored ad counters

COUNTER_KEYS = ["day", "user_id", "ad_id"]
COUNTER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COUNTER_KEYS] + [T.StructField("click_count", T.LongType())]
)
LEDGER_SCHEMA = T.StructType([T.StructField("slice_id", T.StringType()), T.StructField("version", T.LongType())])


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/_slices"
    if not keyed.path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/*")


def read_counter_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored counters: for each day, the rows of the newest committed version holding that day.

    A version holds only the days its slice touched, so a merge rewrites
    those days and nothing else. Versions not yet recorded in the slice
    ledger (an interrupted merge) are ignored.
    """
    committed = _ledger(spark, table_dir).select("version")
    vschema = T.StructType([*COUNTER_SCHEMA.fields, T.StructField("version", T.LongType())])
    if committed.isEmpty():
        return spark.createDataFrame([], COUNTER_SCHEMA)
    rows = spark.read.schema(vschema).option("basePath", table_dir).parquet(f"{table_dir}/version=*")
    rows = rows.join(F.broadcast(committed), "version", "left_semi")
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"], "left_semi").select(*COUNTER_SCHEMA.fieldNames())


def merge_counter_slice(spark: SparkSession, table_dir: str, slice_counts: DataFrame, slice_id: str) -> bool:
    """Add a slice's (day, user_id, ad_id, click_count) to the stored counters; insert new keys.

    The days the slice touches are rewritten as a new version; untouched
    days stay in their versions. The slice id is recorded after the version
    is written, so rerunning a merged slice changes nothing and rerunning an
    interrupted one rewrites the same version. Returns False for a slice
    already merged.
    """
    ledger = _ledger(spark, table_dir)
    if not ledger.where(F.col("slice_id") == slice_id).isEmpty():
        return False
    last = ledger.agg(F.max("version")).first()[0]
    version = 0 if last is None else int(last) + 1
    delta = slice_counts.groupBy(*COUNTER_KEYS).agg(F.sum("click_count").alias("d"))
    days = delta.select("day").distinct()
    current = read_counter_table(spark, table_dir).join(days, "day", "left_semi")
    merged = current.join(delta, COUNTER_KEYS, "full").select(
        *COUNTER_KEYS, (F.coalesce("click_count", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("click_count")
    )
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    spark.createDataFrame([(slice_id, version)], LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{table_dir}/_slices/slice-{hashlib.sha1(slice_id.encode()).hexdigest()}"
    )
    return True
