"""Keeping stored tables right: the clean action table and the nightly category figures."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.actions import explode_categories
from clickscope.operators.cleaning import clean_actions, unify_actions
from clickscope.plans.loads import read_action_table
from clickscope.plans.sqlparts import CATEGORIES_SQL, KIND_SQL
from clickscope.sources import work
from clickscope.sources.tables import ACTION_COLUMNS, USER_VISIT_ACTION, scan_table
from clickscope.sources.writers import write_partitioned
from clickscope.streaming import keyed

# ---------------------------------------------------------------- clean action table


def clean_action_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the table at ``path`` (a fresh folder by default), partitioned by date, with the clean action log."""
    path = path or f"{work.new_work_dir(spark, 'clean_actions')}/table"
    write_partitioned(clean_actions(scan_table(spark, data_dir, "user_visit_action")), path, spread=False)
    return read_action_table(spark, path)


CLEAN_ACTION_LOG_SQL = """
SELECT DISTINCT * REPLACE (substr(action_time, 1, 10) AS date, coalesce(click_category_id, -1) AS click_category_id,
                           coalesce(click_product_id, -1) AS click_product_id)
FROM user_visit_action
"""

# ---------------------------------------------------------------- nightly category figures

# So many late rows at most are sent to every task, to find the stored actions that they may copy.
MOST_SENT = 500_000
FIGURE_KEYS = ["day", "category_id"]
FIGURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FIGURE_KEYS]
    + [T.StructField(c, T.LongType()) for c in ("click_count", "order_count", "pay_count", "users")]
)


def daily_category_figures(actions: DataFrame) -> DataFrame:
    """Clicks, orders, payments and distinct users per day and category of clean actions."""
    named = explode_categories(actions, keep=[F.col("date").alias("day"), "user_id"])
    return named.groupBy(*FIGURE_KEYS).agg(
        *(F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")),
        F.count_distinct("user_id").alias("users"),
    )


def new_actions(rows: DataFrame, store: str, number: int, sizes: dict[str, int]) -> DataFrame:
    """The actions of partition ``number`` that no earlier one has, each once; ``sizes`` counts its rows by day.

    Most rows are of one day, of which earlier partitions have little. Of
    the other days, only the sessions that late rows belong to are compared.
    """
    spark = rows.sparkSession
    stored = keyed.read_changes(spark, f"{store}/actions", USER_VISIT_ACTION, before=number, where=F.col("date").isin(list(sizes)))
    main = F.col("date") == max(sizes, key=sizes.get, default=None)
    late = rows.where(~main).select(F.col("date").alias("late_date"), F.col("session_id").alias("late_session")).distinct()
    if sum(sizes.values()) - max(sizes.values(), default=0) <= MOST_SENT:
        late = F.broadcast(late)
    same = (F.col("date") == F.col("late_date")) & F.col("session_id").eqNullSafe(F.col("late_session"))
    earlier = stored.where(main).unionByName(stored.where(~main).join(late, same, "left_semi"))
    first = rows.withColumn(keyed.BATCH_COL, F.lit(number).cast("bigint")).unionByName(earlier).groupBy(*ACTION_COLUMNS).agg(F.min(keyed.BATCH_COL).alias("first"))
    return first.where(F.col("first") == number).drop("first")


def take_in_partition(rows: DataFrame, store: str, number: int) -> None:
    """Take partition ``number`` of the action log into the store: its new actions, and the figures of the days they belong to.

    Partitions are numbered in the order they arrive. Only the days that
    this one has actions of are read and computed again. Everything goes to
    folders of its own number, made from earlier numbers alone, so a run that
    stopped halfway is completed by running it again.
    """
    spark = rows.sparkSession
    # Kept, as its rows are counted, searched for late ones and compared; on disk, as a day may not fit in memory.
    unified = unify_actions(rows).persist(StorageLevel.DISK_ONLY)
    try:
        # The day itself and those of late rows: a few dates.
        sizes = {r["date"]: r["count"] for r in unified.where(F.col("date").isNotNull()).groupBy("date").count().collect()}
        keyed.write_batch(new_actions(unified, store, number, sizes), f"{store}/actions", number, partition_by=["date"])
    finally:
        unified.unpersist()
    known = keyed.read_changes(spark, f"{store}/actions", USER_VISIT_ACTION, before=number + 1, where=F.col("date").isin(list(sizes)))
    keyed.update_table(daily_category_figures(known), f"{store}/figures", number, FIGURE_KEYS, FIGURE_SCHEMA)


def read_category_figures(spark: SparkSession, store: str) -> DataFrame:
    """The figures after the last partition taken in."""
    return keyed.read_latest(spark, f"{store}/figures", FIGURE_KEYS, FIGURE_SCHEMA)


def nightly_category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category figures of every day, after each date partition of the log was taken in by itself."""
    actions = scan_table(spark, data_dir, "user_visit_action")
    store = work.new_work_dir(spark, "category_figures")
    for number, row in enumerate(actions.select("date").distinct().orderBy("date").collect()):
        take_in_partition(actions.where(F.col("date") == row.date), store, number)
    return read_category_figures(spark, store)


NIGHTLY_CATEGORY_REFRESH_SQL = f"""
SELECT day, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count, count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count, count(DISTINCT user_id) AS users
FROM (SELECT date AS day, user_id, {KIND_SQL} AS kind, unnest({CATEGORIES_SQL}) AS category_id
      FROM ({CLEAN_ACTION_LOG_SQL}) WHERE {KIND_SQL} IS NOT NULL)
GROUP BY day, category_id
"""
