"""Deleting everything stored about users who must be forgotten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.streaming.keyed import path_exists

#: Tables that name users.
USER_TABLES = ("user_visit_action", "ads_log", "ad_impressions", "app_action", "user_info")
LEAST_AGE = 16


def user_of(table: str) -> Column:
    """Whom a row of ``table`` belongs to, as text; a message names its user in the fourth field, decodable or not."""
    if table == "ads_log":
        return F.try_element_at(F.split("msg_value", ",", -1), F.lit(4))
    return F.col("user_id").cast("string")


def users_under_age(users: DataFrame, least_age: int = LEAST_AGE) -> DataFrame:
    """user_id of everyone with a profile row that says they are younger than ``least_age``."""
    return users.where(F.col("age") < least_age).select("user_id").distinct()


def erase_users(users: DataFrame, database: str, work_dir: str) -> DataFrame:
    """Remove all rows of ``users`` (user_id) from the catalog tables of ``database`` that name users.

    Returns one row per table: removed, kept (rows) and users (distinct
    erased users found). Everything needed to go on lies in ``work_dir``,
    which belongs to one erasure: the list, then per table its figures and
    remaining rows, then a mark once the table holds just these. If a run
    stops anywhere, another with the same folder completes it; a completed
    one is not done again.
    """
    spark = users.sparkSession

    def step(name: str, make) -> DataFrame:
        """The table saved under ``name``, made now unless an earlier run completed it."""
        path = f"{work_dir}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            make().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    listed = step("users", lambda: users.select(F.col("user_id").cast("string").alias("_user")).where("_user IS NOT NULL").distinct())
    reports = []
    for name in USER_TABLES:
        table = f"{database}.{name}"

        def count(name=name, table=table) -> DataFrame:
            found = spark.table(table).select(user_of(name).alias("_user")).join(listed.withColumn("_found", F.lit(True)), "_user", "left")
            return found.agg(
                F.lit(name).alias("table_name"),
                F.count("_found").alias("removed"),
                (F.count(F.lit(1)) - F.count("_found")).alias("kept"),
                F.count_distinct(F.when(F.col("_found"), F.col("_user"))).alias("users"),
            )

        def remaining(name=name, table=table) -> DataFrame:
            rows = spark.table(table)
            return rows.withColumn("_user", user_of(name)).join(listed, "_user", "left_anti").select(rows.columns)

        def replace(name=name, table=table) -> DataFrame:
            step(f"remaining/{name}", remaining).write.insertInto(table, overwrite=True)
            return spark.range(1)

        reports.append(step(f"figures/{name}", count))
        step(f"remaining/{name}", remaining)
        step(f"replaced/{name}", replace)
    return reduce(DataFrame.unionByName, reports)
