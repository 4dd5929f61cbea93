from clickscope.plans import reports
from tests.oracle import assert_same, duck

COLS = ["category_id", "click_count", "order_count", "pay_count"]


def test_category_top10_matches_sql(spark, sf001):
    df = reports.category_top10_report(spark, sf001, task_id="t-1")
    assert df.columns == ["task_id", *COLS]
    assert {r.task_id for r in df.collect()} == {"t-1"}
    assert_same(df.drop("task_id"), sf001, reports.CATEGORY_TOP10_SQL)


def test_category_session_top10_matches_sql(spark, sf001):
    df = reports.category_session_top10_report(spark, sf001, task_id="t-1")
    assert df.columns == ["task_id", "category_id", "session_id", "click_count"]
    assert_same(df.drop("task_id"), sf001, reports.CATEGORY_SESSION_TOP10_SQL)


def test_page_conversion_matches_sql(spark, sf001):
    df = reports.page_conversion_report(spark, sf001, task_id="t-1")
    assert df.columns == ["task_id", "page_flow", "rate"]
    assert_same(df.drop("task_id"), sf001, reports.PAGE_CONVERSION_SQL)


def test_area_top3_matches_sql(spark, sf001):
    df = reports.area_product_top3_report(spark, sf001)
    assert_same(df, sf001, reports.AREA_PRODUCT_TOP3_SQL)


def test_area_counts_matches_sql(spark, odd):
    assert_same(reports.area_product_counts_job(spark, odd), odd, reports.AREA_PRODUCT_COUNTS_SQL)


def test_area_top3_by_day_matches_sql(spark, sf001):
    assert_same(reports.area_product_top3_by_day(spark, sf001), sf001, reports.AREA_PRODUCT_TOP3_BY_DAY_SQL)


def test_cohort_matches_sql(spark, odd):
    assert_same(reports.cohort_actions(spark, odd), odd, reports.COHORT_ACTIONS_SQL)
