"""Reports over the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import actions as act
from clickscope.operators.hierarchy import with_ancestors
from clickscope.plans.activity import CATEGORY_COUNTS_SQL
from clickscope.sources.tables import Tables

COUNTS = ("click_count", "order_count", "pay_count")


def roll_up_categories(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum ``counts`` (category_id as text and the three counts) over each category and all below it.

    One row per row of ``categories`` and one, with a NULL category, for the
    texts that name no category.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    named = counts.withColumnRenamed("category_id", "named")
    tree = with_ancestors(categories, "category_id", "parent_id").withColumn("named", F.col("node").cast("string"))
    totals = tree.join(named, "named").groupBy(F.col("ancestor").alias("category_id")).agg(*sums)
    rows = categories.join(totals, "category_id", "left").select(
        "category_id", "category_name", "parent_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS)
    )
    known = categories.select(F.col("category_id").cast("string").alias("named"))
    return rows.unionByName(named.join(known, "named", "left_anti").agg(*sums), allowMissingColumns=True)


def category_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments of every category together with all categories below it."""
    t = Tables(spark, data_dir)
    return roll_up_categories(act.category_counts(t.user_visit_action), t.category_info)


CATEGORY_TREE_REPORT_SQL = f"""
WITH RECURSIVE c AS ({CATEGORY_COUNTS_SQL}),
up AS (SELECT category_id AS node, category_id AS ancestor FROM category_info
       UNION SELECT up.node, i.parent_id FROM up JOIN category_info i ON i.category_id = up.ancestor WHERE i.parent_id IS NOT NULL),
s AS (SELECT up.ancestor, sum(click_count) AS click_count, sum(order_count) AS order_count, sum(pay_count) AS pay_count
      FROM up JOIN c ON c.category_id = CAST(up.node AS VARCHAR) GROUP BY up.ancestor)
SELECT i.category_id, category_name, parent_id, CAST(coalesce(click_count, 0) AS BIGINT) AS click_count,
       CAST(coalesce(order_count, 0) AS BIGINT) AS order_count, CAST(coalesce(pay_count, 0) AS BIGINT) AS pay_count
FROM category_info i LEFT JOIN s ON s.ancestor = i.category_id
UNION ALL
SELECT NULL, NULL, NULL, CAST(coalesce(sum(click_count), 0) AS BIGINT), CAST(coalesce(sum(order_count), 0) AS BIGINT),
       CAST(coalesce(sum(pay_count), 0) AS BIGINT)
FROM c WHERE category_id NOT IN (SELECT CAST(category_id AS VARCHAR) FROM category_info)
"""
