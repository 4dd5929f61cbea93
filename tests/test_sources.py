import tempfile

import pytest

from clickscope.plans.reports import area_product_counts_job
from clickscope.sources.tables import ACTION_COLUMNS, scan_table, stream_path


def test_declared_schema_is_bound(spark, sf0001):
    df = scan_table(spark, sf0001, "user_visit_action")
    assert df.columns == ACTION_COLUMNS
    assert dict(df.dtypes)["user_id"] == "bigint"


def test_drifted_file_fails_loudly(spark):
    folder = tempfile.mkdtemp(prefix="run-drift-")
    # Made-up table whose user_id drifted from a number to text.
    spark.createDataFrame([("2026-03-01", "u1")], "date string, user_id string").write.parquet(
        f"{folder}/user_visit_action.parquet"
    )
    with pytest.raises(Exception):
        scan_table(spark, folder, "user_visit_action").collect()


def test_stream_path_matches_file_or_folder():
    assert stream_path("/data/shop/", "ads_log") == "/data/shop/ads_log.parquet*"


def test_jobs_read_a_database_like_a_folder(spark, odd):
    location = tempfile.mkdtemp(prefix="run-shop-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_copy LOCATION '{location}'")
    for name in ("user_visit_action", "city_info", "product_info"):
        scan_table(spark, odd, name).write.mode("overwrite").saveAsTable(f"shop_copy.{name}")
    rows = [sorted(map(tuple, area_product_counts_job(spark, d).collect()), key=str) for d in (odd, "catalog:shop_copy")]
    assert rows[0] and rows[0] == rows[1]
