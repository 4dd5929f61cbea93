"""The physical plans of the batch jobs stay inside the JVM and never form a cartesian product."""

import pytest

from clickscope.operators.funnel import flow_steps, page_conversion
from clickscope.operators.sequences import pairs_from_steps
from clickscope.plans import activity, reports
from clickscope.sources.tables import scan_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.area_product_counts_job(spark, sf0001))
    assert "ReadSchema: struct<click_product_id:bigint,city_id:bigint>" in plan
    assert "GreaterThan(click_product_id,-1)" in plan


def test_page_moves_shuffle_the_steps_once(spark, sf0001):
    plan = _plan(activity.page_transition_counts(spark, sf0001))
    steps_shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(session_id" in line and "action_time" in line]
    assert len(steps_shuffles) == 1, steps_shuffles


def test_moves_and_days_share_one_shuffle_of_stored_steps(spark):
    rows = [("s", "2024-01-01 10:00:00", 1, 2), ("s", "2024-01-02 10:00:00", 2, 1), (None, "2024-01-02 10:00:00", 2, 1)]
    steps = spark.createDataFrame(rows, "session_id string, action_time string, page_id long, copies long")
    moves = pairs_from_steps(steps)
    assert sorted(tuple(r) for r in moves.collect()) == [("s", 1, 1, 1), ("s", 1, 2, 1)]
    assert "ReusedExchange" in _plan(moves)


def test_page_conversion_reads_the_log_for_its_steps_alone(spark, sf0001):
    plan = _plan(page_conversion(scan_table(spark, sf0001, "user_visit_action"), flow_steps(spark)))
    assert "flow-steps" in plan and "user_visit_action" not in plan


def test_orphans_are_counted_per_id_before_the_join(spark, sf0001):
    plan = _plan(activity.orphan_actions(spark, sf0001))
    assert plan.count("LeftAnti") == 3 and "Expand" not in plan
