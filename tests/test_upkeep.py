import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickscope.operators.cleaning import clean_actions, unify_actions
from clickscope.plans import reach, upkeep, warehouse
from clickscope.sources.tables import USER_VISIT_ACTION, scan_table
from clickscope.sources.writers import write_partitioned
from clickscope.streaming import keyed
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_clean_log_and_figures_match_sql(spark, folder):
    clean = upkeep.clean_action_log(spark, folder)
    assert_same(clean, folder, upkeep.CLEAN_ACTION_LOG_SQL)
    assert clean_actions(clean).exceptAll(clean).isEmpty() and clean_actions(clean).count() == clean.count()
    assert_same(upkeep.nightly_category_refresh(spark, folder), folder, upkeep.NIGHTLY_CATEGORY_REFRESH_SQL)


def test_clean_actions_lie_by_date(spark, sf001):
    """Tasks hold one range of days after the other, so the table is written without another shuffle."""
    clean = clean_actions(scan_table(spark, sf001, "user_visit_action"))
    tasks = clean.groupBy(F.spark_partition_id().alias("task")).agg(F.min("date").alias("low"), F.max("date").alias("high")).orderBy("task").collect()
    assert len(tasks) > 1 and all(a.high <= b.low for a, b in zip(tasks, tasks[1:], strict=False))


def test_clean_log_replaces_the_table(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-clean-") + "/table"
    old = scan_table(spark, sf0001, "user_visit_action").limit(5).withColumn("date", F.lit("1999-01-01"))
    write_partitioned(old, path)
    assert_same(upkeep.clean_action_log(spark, sf0001, path), sf0001, upkeep.CLEAN_ACTION_LOG_SQL)


def test_a_partition_taken_in_twice_or_halfway(spark, sf0001):
    actions = scan_table(spark, sf0001, "user_visit_action")
    store = tempfile.mkdtemp(prefix="run-figures-")
    days = [r.date for r in actions.select("date").distinct().orderBy("date").collect()]
    for number, day in enumerate(days[:4]):
        upkeep.take_in_partition(actions.where(F.col("date") == day), store, number)
    before = sorted(upkeep.read_category_figures(spark, store).collect())
    # Once more under its own number, as after a stop, and once more as a new partition.
    for number in (3, 4):
        upkeep.take_in_partition(actions.where(F.col("date") == days[3]), store, number)
        assert sorted(upkeep.read_category_figures(spark, store).collect()) == before


def test_a_partition_is_read_once(spark, sf0001, monkeypatch):
    """What is compared comes from the rows kept at the first look at the partition."""
    relations, write = [], keyed.write_batch

    def noted(df, *args, **options):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        relations.append({leaves.apply(i).nodeName() for i in range(leaves.size())})
        write(df, *args, **options)

    monkeypatch.setattr(keyed, "write_batch", noted)
    actions = scan_table(spark, sf0001, "user_visit_action")
    day = actions.agg(F.min("date")).first()[0]
    upkeep.take_in_partition(actions.where(F.col("date") == day), tempfile.mkdtemp(prefix="run-figures-"), 0)
    assert "InMemoryRelation" in relations[0] and "LogicalRelation" not in relations[0], relations


def test_rows_without_a_time_leave_no_figures(spark):
    """Made-up rows: one without a time, one twice, one without a user."""
    rows = [("d", 1, "s", 1, None, 7), *[("d", 1, "s", 1, "2024-01-01 10:00:00", 7)] * 2, ("d", None, "s", 1, "2024-01-01 10:00:00", 7)]
    named = spark.createDataFrame(rows, "date string, user_id long, session_id string, page_id long, action_time string, click_category_id long")
    log = named.select(*(F.col(f.name) if f.name in named.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in USER_VISIT_ACTION))
    store = tempfile.mkdtemp(prefix="run-figures-")
    for number in (0, 1):
        upkeep.take_in_partition(log, store, number)
        assert [tuple(r) for r in upkeep.read_category_figures(spark, store).collect()] == [("2024-01-01", "7", 2, 0, 0, 1)]


def test_users_of_every_range(spark, folder):
    assert_same(reach.distinct_users_by_date_range(spark, folder), folder, reach.DISTINCT_USERS_BY_DATE_RANGE_SQL)


def test_a_day_is_added_by_itself(spark, sf0001):
    actions = scan_table(spark, sf0001, "user_visit_action")
    path = tempfile.mkdtemp(prefix="run-reach-") + "/table"
    days = [r.date for r in actions.select("date").distinct().orderBy("date").collect()]
    for day in [*days, days[2]]:
        reach.add_day_users(actions.where(F.col("date") == day), path)
    stored = reach.read_day_users(spark, path)
    assert_same(reach.users_by_range(stored), sf0001, reach.DISTINCT_USERS_BY_DATE_RANGE_SQL)
    got = {tuple(r) for r in reach.users_in_range(stored, days[1], days[4]).collect()}
    assert got == {(r.category_id, r.users) for r in reach.users_by_range(stored).collect() if (r.start_date, r.end_date) == (days[1], days[4])}


def test_warehouse_reports_match_sql_and_replace_the_last_run(spark, sf001, sf0001):
    warehouse.warehouse_report_run(spark, sf0001)
    assert_same(warehouse.warehouse_report_run(spark, sf001), sf001, warehouse.WAREHOUSE_REPORT_SQL)
    runs = {r.task_id for t in list(warehouse.REPORT_ROWS)[:3] for r in spark.table(t).select("task_id").distinct().collect()}
    assert len(runs) == 1


def test_only_sessions_of_late_rows_are_compared(spark, sf0001):
    """The stored day before isn't shuffled whole for the few late rows that may copy its actions."""
    actions = unify_actions(scan_table(spark, sf0001, "user_visit_action")).distinct()
    first, second = (r.date for r in actions.select("date").distinct().orderBy("date").limit(2).collect())
    store = tempfile.mkdtemp(prefix="run-figures-")
    upkeep.take_in_partition(actions.where(F.col("date") == first), store, 0)
    copies = actions.where(F.col("date") == first).limit(3)
    rows = actions.where(F.col("date") == second).unionByName(copies).unionByName(copies.withColumn("page_id", F.lit(-5).cast("bigint")))
    sizes = {r["date"]: r["count"] for r in rows.groupBy("date").count().collect()}
    new = upkeep.new_actions(rows, store, 1, sizes)
    assert "BroadcastHashJoin" in new._jdf.queryExecution().executedPlan().toString()
    assert new.where(F.col("date") == first).count() == new.where("page_id = -5").count() == 3
    assert new.count() == sizes[second] + 3
