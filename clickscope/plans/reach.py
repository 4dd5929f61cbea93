"""How many different users the shop and its categories reach in any range of days.

Each day's users are stored once, per category. A user counts for a range
on their first active day in it, so what matters is each user's day and the
one before: these pairs are counted, and running sums over them give every
range exactly, without comparing users again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.columns import action_kind, kind_categories
from clickscope.plans.sqlparts import CATEGORIES_SQL, KIND_SQL
from clickscope.sources import work
from clickscope.sources.tables import scan_table
from clickscope.sources.writers import replace_date_partitions

DAY_USERS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
    ]
)


def add_day_users(actions: DataFrame, path: str) -> None:
    """Store the users of the days in ``actions``: of each category that their rows name, and of all rows (category NULL).

    Only these days' partitions are written; adding a day again replaces it.
    """
    named = F.array_distinct(F.coalesce(kind_categories(action_kind()), F.array().cast("array<string>")))
    everyone = F.array(F.lit(None).cast("string"))
    rows = actions.select("date", F.col("date").alias("day"), F.explode(F.concat(named, everyone)).alias("category_id"), "user_id")
    replace_date_partitions(rows.distinct(), path)


def read_day_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored users: day, category_id, user_id."""
    return spark.read.schema(DAY_USERS).parquet(path)


def users_in_range(day_users: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct users per category, and of the whole shop (category NULL), from day ``start`` to ``end``."""
    return day_users.where(F.col("day").between(start, end)).groupBy("category_id").agg(F.count_distinct("user_id").alias("users"))


def users_by_range(day_users: DataFrame) -> DataFrame:
    """Distinct users per category in every range of days: start_date, end_date, category_id, users."""
    days = day_users.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))
    last = days.count()
    active = day_users.join(days, "day").select("category_id", "user_id", "place")
    before = F.lag("place", 1, 0).over(Window.partitionBy("category_id", "user_id").orderBy("place"))
    # A user active on day `place` is new to every range that starts after their active day before it.
    news = active.select("category_id", (before + 1).alias("start"), F.col("place").alias("end")).groupBy("category_id", "start", "end").agg(
        F.count("*").alias("users")
    )
    every = day_users.select("category_id").distinct().select("category_id", F.explode(F.sequence(F.lit(1), F.lit(max(last, 1)))).alias("start"))
    every = every.select("category_id", "start", F.explode(F.sequence("start", F.lit(max(last, 1)))).alias("end"), F.lit(0).cast("bigint").alias("users"))
    cells = news.unionByName(every).groupBy("category_id", "start", "end").agg(F.sum("users").alias("users"))
    new_by_start = F.sum("users").over(Window.partitionBy("category_id", "end").orderBy("start"))
    reached = F.sum("users").over(Window.partitionBy("category_id", "start").orderBy("end"))
    counted = cells.withColumn("users", new_by_start).withColumn("users", reached).where("users > 0")
    return (
        counted.join(days.select(F.col("place").alias("start"), F.col("day").alias("start_date")), "start")
        .join(days.select(F.col("place").alias("end"), F.col("day").alias("end_date")), "end")
        .select("start_date", "end_date", "category_id", "users")
    )


def distinct_users_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the shop and of each category in every range of days of the log."""
    path = f"{work.new_work_dir(spark, 'day_users')}/table"
    add_day_users(scan_table(spark, data_dir, "user_visit_action"), path)
    return users_by_range(read_day_users(spark, path))


DISTINCT_USERS_BY_DATE_RANGE_SQL = f"""
WITH u AS (SELECT DISTINCT date, user_id, unnest({CATEGORIES_SQL}) AS category_id FROM user_visit_action WHERE {KIND_SQL} IS NOT NULL
           UNION ALL SELECT DISTINCT date, user_id, NULL FROM user_visit_action),
d AS (SELECT DISTINCT date FROM user_visit_action)
SELECT s.date AS start_date, e.date AS end_date, category_id, count(DISTINCT user_id) AS users
FROM d s JOIN d e ON s.date <= e.date JOIN u ON u.date BETWEEN s.date AND e.date
GROUP BY s.date, e.date, category_id
"""
