import pytest

from clickscope.plans import activity as A
from tests.oracle import assert_same

CASES = [
    (A.explode_action_categories, A.EXPLODE_ACTION_CATEGORIES_SQL),
    (A.category_counts, A.CATEGORY_COUNTS_SQL),
    (A.category_session_counts, A.CATEGORY_SESSION_COUNTS_SQL),
    (A.category_top10_by_day, A.CATEGORY_TOP10_BY_DAY_SQL),
    (A.category_conversion_rates, A.CATEGORY_CONVERSION_RATES_SQL),
    (A.product_action_counts, A.PRODUCT_ACTION_COUNTS_SQL),
    (A.product_name_collisions, A.PRODUCT_NAME_COLLISIONS_SQL),
    (A.page_view_counts, A.PAGE_VIEW_COUNTS_SQL),
    (A.page_transition_counts, A.PAGE_TRANSITION_COUNTS_SQL),
    (A.page_next_top3, A.PAGE_NEXT_TOP3_SQL),
    (A.page_dwell_time, A.PAGE_DWELL_TIME_SQL),
    (A.page_exit_rates, A.PAGE_EXIT_RATES_SQL),
    (A.page_conversion_by_professional, A.PAGE_CONVERSION_BY_PROFESSIONAL_SQL),
    (A.session_summary, A.SESSION_SUMMARY_SQL),
    (A.user_daily_activity, A.USER_DAILY_ACTIVITY_SQL),
    (A.user_return_rate_daily, A.USER_RETURN_RATE_DAILY_SQL),
    (A.cohort_profile_rollup, A.COHORT_PROFILE_ROLLUP_SQL),
    (A.action_kind_hourly, A.ACTION_KIND_HOURLY_SQL),
    (A.search_keyword_top, A.SEARCH_KEYWORD_TOP_SQL),
    (A.search_to_click_conversion, A.SEARCH_TO_CLICK_CONVERSION_SQL),
    (A.late_landed_actions, A.LATE_LANDED_ACTIONS_SQL),
    (A.duplicate_action_rows, A.DUPLICATE_ACTION_ROWS_SQL),
    (A.user_profile_conflicts, A.USER_PROFILE_CONFLICTS_SQL),
    (A.orphan_actions, A.ORPHAN_ACTIONS_SQL),
    (A.area_city_click_rollup, A.AREA_CITY_CLICK_ROLLUP_SQL),
    (A.page_conversion_by_day, A.PAGE_CONVERSION_BY_DAY_SQL),
    (A.category_session_top10_by_day, A.CATEGORY_SESSION_TOP10_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    import os

    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_copies_meet_before_they_are_counted(spark, sf001):
    """No task holds the distinct rows of a whole input file in its memory."""
    plan = A.duplicate_action_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
