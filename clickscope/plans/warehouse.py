"""Reports over catalog tables: inputs found by name, results stored in report tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.plans import reports
from clickscope.sources.tables import CATALOG, scan_table
from clickscope.sources.writers import replace_table, table_location

REPORT_INPUTS = ("user_visit_action", "user_info", "city_info", "product_info")

#: Each report table with the columns that name a row's group and item and hold its value.
REPORT_ROWS = {
    "category_top10": ("NULL", "category_id", "click_count"),
    "category_top10_session_count": ("category_id", "session_id", "click_count"),
    "page_conversion_rate": ("NULL", "page_flow", "rate"),
    "area_click_top10": ("area", "product_name", "click_count"),
}


def load_tables(spark: SparkSession, data_dir: str, names: Sequence[str], database: str) -> None:
    """Replace the tables ``names`` of ``database`` with those of the data folder, rows unchanged."""
    for name in names:
        replace_table(scan_table(spark, data_dir, name), f"{database}.{name}", table_location(spark, f"{database}.{name}"))


def run_warehouse_reports(spark: SparkSession, database: str) -> DataFrame:
    """Run the four reports on the tables of ``database`` and store each in its report table.

    Returns the rows that the report tables then hold: report, group_name,
    item, value.
    """
    source, run = f"{CATALOG}{database}", reports.new_task_id()
    reports.category_top10_report(spark, source, task_id=run)
    reports.category_session_top10_report(spark, source, task_id=run)
    reports.page_conversion_report(spark, source, task_id=run)
    reports.area_product_top3_report(spark, source)
    return reduce(DataFrame.unionByName, [
        spark.table(name).select(
            F.lit(name).alias("report"),
            *(F.expr(f"CAST({column} AS STRING)").alias(alias) for column, alias in zip(columns, ("group_name", "item", "value"), strict=True)),
        )
        for name, columns in REPORT_ROWS.items()
    ])


def warehouse_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report inputs into the catalog and run all four reports there."""
    database = spark.catalog.currentDatabase()
    load_tables(spark, data_dir, REPORT_INPUTS, database)
    return run_warehouse_reports(spark, database)


WAREHOUSE_REPORT_SQL = f"""
SELECT 'category_top10' AS report, NULL AS group_name, category_id AS item, CAST(click_count AS VARCHAR) AS value
FROM ({reports.CATEGORY_TOP10_SQL})
UNION ALL SELECT 'category_top10_session_count', category_id, session_id, CAST(click_count AS VARCHAR)
FROM ({reports.CATEGORY_SESSION_TOP10_SQL})
UNION ALL SELECT 'page_conversion_rate', NULL, page_flow, rate FROM ({reports.PAGE_CONVERSION_SQL})
UNION ALL SELECT 'area_click_top10', area, product_name, CAST(click_count AS VARCHAR) FROM ({reports.AREA_PRODUCT_TOP3_SQL})
"""
