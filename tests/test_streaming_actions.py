import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickscope.plans import activity, reports
from clickscope.sources.tables import SCHEMAS, Tables
from clickscope.streaming import actions as S
from clickscope.streaming import keyed
from clickscope.streaming.runner import AVAILABLE_NOW, run_until_done
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


SESSION_COLUMNS = ["session_id", "user_id", "first_time", "last_time", "actions", "clicks", "orders", "pays"]


def test_category_counts_stream(spark, folder):
    assert_same(S.live_category_counts_stream(spark, folder), folder, activity.CATEGORY_COUNTS_SQL)


def test_session_activity_stream(spark, folder):
    assert_same(S.session_activity_stream(spark, folder), folder, activity.SESSION_SUMMARY_SQL, columns=SESSION_COLUMNS)


def test_area_top3_stream(spark, folder):
    assert_same(S.live_area_top3_stream(spark, folder), folder, reports.AREA_PRODUCT_TOP3_SQL)


def test_page_conversion_stream(spark, folder):
    assert_same(S.live_page_conversion_stream(spark, folder), folder, reports.PAGE_CONVERSION_SQL)


def _shuffled_files(spark, src, parts):
    """The action log cut into ``parts`` files in a random order of rows, as late and early data would arrive."""
    out = tempfile.mkdtemp(prefix="run-actions-")
    log = spark.read.parquet(os.path.join(src, "user_visit_action.parquet"))
    ranked = log.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.xxhash64(*log.columns), "action_time")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"p{i:03d}"))
    flat = tempfile.mkdtemp(prefix="run-actions-flat-")
    for name in sorted(os.listdir(out)):
        for f in os.listdir(os.path.join(out, name)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(out, name, f), os.path.join(flat, f"{name}-{f}"))
    return flat


def test_page_conversion_stream_in_many_batches(spark, odd, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 2)
    src = _shuffled_files(spark, odd, 4)
    out = keyed.new_work_dir(spark, "conversion-test")
    stream = spark.readStream.schema(SCHEMAS["user_visit_action"]).option("maxFilesPerTrigger", 1).parquet(src)
    run_until_done(S.start_page_conversion(stream, Tables(spark, odd).user_info, out, trigger=AVAILABLE_NOW))
    assert_same(S.read_published(spark, f"{out}/published", S.RATE_SCHEMA), odd, reports.PAGE_CONVERSION_SQL)


def test_page_conversion_finds_the_moves_of_a_batch_once(spark, odd, monkeypatch):
    relations, update = {}, keyed.update_table

    def noted(df, path, *args):
        relations[os.path.basename(path)] = df._jdf.queryExecution().withCachedData().collectLeaves().size()
        update(df, path, *args)

    monkeypatch.setattr(keyed, "update_table", noted)
    S.live_page_conversion_stream(spark, odd)
    # The kept moves and the totals so far; the kept steps and the views so far.
    assert relations["totals"] <= 2 and relations["views"] <= 2


def test_steps_without_a_time_stay_apart(spark):
    """NULL matches no stored step, so both rows stay among the steps of their session."""
    old = spark.createDataFrame([("s", None, 1, 2), ("s", "t", 1, 2)], S.STEP_SCHEMA)
    new = spark.createDataFrame([("s", None, 1, 1), ("s", "t", 1, 1)], S.STEP_SCHEMA).withColumnRenamed("copies", "_d")
    got = {tuple(r) for r in S._add(new, old, S.STEP_KEYS, "copies", "full").collect()}
    assert got == {("s", None, 1, 2, None), ("s", None, 1, 1, 1), ("s", "t", 1, 3, 1)}


def test_area_top3_stream_in_many_batches(spark, odd, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 2)
    src = _shuffled_files(spark, odd, 3)
    out = keyed.new_work_dir(spark, "area-test")
    t = Tables(spark, odd)
    stream = spark.readStream.schema(SCHEMAS["user_visit_action"]).option("maxFilesPerTrigger", 1).parquet(src)
    run_until_done(S.start_area_top3(stream, t.city_info, t.product_info, out, trigger=AVAILABLE_NOW))
    assert_same(S.read_published(spark, f"{out}/published", S.AREA_TOP_SCHEMA), odd, reports.AREA_PRODUCT_TOP3_SQL)
