"""The shop's four offline reports over the action log.

* category ranking: top categories by clicks, then orders, then payments
  among a date/age cohort;
* session ranking: the most active cohort sessions of each top category;
* page conversion: step-to-step conversion along a target page flow;
* area ranking: top clicked products per sales area with city shares
  (over the whole log, no cohort).

Each report is tagged with a run id (one UUID per run) except the area
ranking, which the shop stores without one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import format_percent
from clickscope.operators import actions as act
from clickscope.operators.areas import area_product_counts, area_top_products, enrich_clicks
from clickscope.operators.funnel import DEFAULT_FLOW, flow_steps, page_conversion
from clickscope.plans.sqlparts import CATEGORIES_SQL, KIND_SQL, cohort_sql, percent_sql, transitions_sql
from clickscope.sources.tables import Tables
from clickscope.sources.writers import store_report


def new_task_id() -> str:
    """A fresh run id."""
    return str(uuid.uuid4())


def tag_run(df: DataFrame, task_id: str) -> DataFrame:
    """Put the run id in front of every row (one literal per run, not one per row)."""
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)


def load_cohort(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = None,
    end_date: str | None = None,
    start_age: int | None = 20,
    end_age: int | None = 50,
    user_columns=(),
) -> DataFrame:
    """Cohort actions of a data folder; ``user_columns`` carries columns of the admitting user row."""
    t = Tables(spark, data_dir)
    return act.cohort_actions(
        t.user_visit_action, t.user_info, start_date, end_date, start_age, end_age, user_columns
    )


def cohort_actions(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, start_age=20, end_age=50
) -> DataFrame:
    """Actions of a date range by users of an age range, the 13 action columns unchanged."""
    return load_cohort(spark, data_dir, start_date, end_date, start_age, end_age)


COHORT_ACTIONS_SQL = cohort_sql()


def category_top10_report(
    spark: SparkSession,
    data_dir: str,
    start_date=None,
    end_date=None,
    start_age=20,
    end_age=50,
    n: int = 10,
    task_id: str | None = None,
) -> DataFrame:
    """Top n categories of the cohort by clicks, orders and payments, tagged with the run id and stored."""
    cohort = load_cohort(spark, data_dir, start_date, end_date, start_age, end_age)
    top = act.top_categories(cohort, n)
    return store_report("category_top10", tag_run(top, task_id or new_task_id()))


# The ranking without its run id.
CATEGORY_TOP10_SQL = f"""
WITH c AS ({cohort_sql()}),
e AS (SELECT {KIND_SQL} AS kind, unnest({CATEGORIES_SQL}) AS category_id FROM c WHERE {KIND_SQL} IS NOT NULL)
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM e GROUP BY category_id
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
"""


def category_session_top10_report(
    spark: SparkSession,
    data_dir: str,
    start_date=None,
    end_date=None,
    start_age=20,
    end_age=50,
    n: int = 10,
    task_id: str | None = None,
) -> DataFrame:
    """For each top category, its n cohort sessions with most actions naming it, tagged with the run id and stored."""
    cohort = load_cohort(spark, data_dir, start_date, end_date, start_age, end_age)
    top = act.top_categories(cohort, n)
    sessions = act.top_category_sessions(cohort, top, n)
    return store_report("category_top10_session_count", tag_run(sessions, task_id or new_task_id()))


CATEGORY_SESSION_TOP10_SQL = f"""
WITH c AS ({cohort_sql()}),
top AS ({CATEGORY_TOP10_SQL}),
e AS (SELECT session_id, unnest(list_distinct({CATEGORIES_SQL})) AS category_id FROM c WHERE {KIND_SQL} IS NOT NULL),
cnt AS (SELECT category_id, session_id, count(*) AS click_count FROM e
        WHERE category_id IN (SELECT category_id FROM top) GROUP BY 1, 2)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM cnt)
WHERE rn <= 10
"""


def page_conversion_report(
    spark: SparkSession,
    data_dir: str,
    start_date=None,
    end_date=None,
    start_age=20,
    end_age=50,
    flow: str = DEFAULT_FLOW,
    task_id: str | None = None,
) -> DataFrame:
    """Conversion rate of each step of ``flow`` over the cohort, as percent text, tagged with the run id and stored."""
    cohort = load_cohort(spark, data_dir, start_date, end_date, start_age, end_age)
    conv = page_conversion(cohort, flow_steps(spark, flow))
    rates = conv.select("page_flow", format_percent("ratio").alias("rate"))
    return store_report("page_conversion_rate", tag_run(rates, task_id or new_task_id()))


PAGE_CONVERSION_SQL = f"""
WITH k AS (SELECT * FROM ({cohort_sql()}) WHERE CAST(page_id AS VARCHAR) IN ('1','2','3','4','5','6','7')),
t AS ({transitions_sql('SELECT * FROM k')}),
m AS (SELECT from_page, to_page, count(*) AS n FROM t WHERE to_page IS NOT NULL GROUP BY 1, 2),
v AS (SELECT page_id, count(*) AS views FROM k GROUP BY 1),
s AS (SELECT i AS from_page, i + 1 AS to_page FROM range(1, 7) r(i))
SELECT CAST(s.from_page AS VARCHAR) || '->' || CAST(s.to_page AS VARCHAR) AS page_flow,
       {percent_sql('m.n / v.views')} AS rate
FROM s JOIN m ON m.from_page = s.from_page AND m.to_page = s.to_page JOIN v ON v.page_id = s.from_page
"""


def area_product_top3_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n clicked product names per sales area (ties kept) with the two leading cities' shares."""
    t = Tables(spark, data_dir)
    clicks = enrich_clicks(t.user_visit_action, t.city_info, t.product_info)
    top = area_top_products(area_product_counts(clicks), n)
    return store_report("area_click_top10", top.select("area", "product_name", "click_count", "remark"))


def area_product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and city remark for every (area, product_name) group, without the rank filter."""
    t = Tables(spark, data_dir)
    clicks = enrich_clicks(t.user_visit_action, t.city_info, t.product_info)
    return area_product_counts(clicks)


def _area_counts_sql(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
WITH j AS (SELECT {k}c.area, c.city_name, p.product_name
           FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
           JOIN product_info p ON a.click_product_id = p.product_id WHERE a.click_product_id > -1),
pc AS (SELECT {k}area, product_name, city_name, count(*) AS n FROM j GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY {k}area, product_name) AS total,
             row_number() OVER (PARTITION BY {k}area, product_name ORDER BY n DESC, city_name) AS rn FROM pc),
g AS (SELECT {k}area, product_name, max(total) AS click_count,
             max(CASE WHEN rn = 1 THEN city_name END) AS city1, max(CASE WHEN rn = 1 THEN n END) AS n1,
             max(CASE WHEN rn = 2 THEN city_name END) AS city2, max(CASE WHEN rn = 2 THEN n END) AS n2
      FROM r GROUP BY ALL)
SELECT {k}area, product_name, CAST(click_count AS BIGINT) AS click_count,
       concat_ws(', ', city1 || ':' || {percent_sql('n1 / click_count')},
                 city2 || ':' || {percent_sql('n2 / click_count')},
                 '其他:' || {percent_sql('(1.0 - n1 / click_count) - coalesce(n2 / click_count, 0.0)')}) AS remark
FROM g"""


AREA_PRODUCT_COUNTS_SQL = _area_counts_sql()

AREA_PRODUCT_TOP3_SQL = f"""
SELECT area, product_name, click_count, remark FROM (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rk FROM ({AREA_PRODUCT_COUNTS_SQL}))
WHERE rk <= 3
"""

AREA_PRODUCT_TOP3_BY_DAY_SQL = f"""
SELECT date, area, product_name, click_count, remark FROM (
  SELECT *, rank() OVER (PARTITION BY date, area ORDER BY click_count DESC) AS rk FROM ({_area_counts_sql('date')}))
WHERE rk <= 3
"""


def area_product_top3_by_day(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The area report computed separately within each value of the date column."""
    t = Tables(spark, data_dir)
    clicks = enrich_clicks(t.user_visit_action, t.city_info, t.product_info, keep=["date"])
    top = area_top_products(area_product_counts(clicks, ["date"]), n, ["date"])
    return top.select("date", "area", "product_name", "click_count", "remark")
