"""Jobs over the whole action log: counts by category, product, page, session, user and time.

None of these applies the report cohort; each reads every action row,
repeats included, unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import action_kind, format_percent, normalize_keyword, split_ids, text_seconds
from clickscope.operators import actions as act
from clickscope.operators.cleaning import COPY_KEYS, tasks_for
from clickscope.operators.funnel import DEFAULT_FLOW, flow_steps, funnel_completion, page_conversion
from clickscope.operators.ranking import top_n_per_group
from clickscope.operators.sequences import dwell_steps, session_exits, transition_counts
from clickscope.plans.reports import load_cohort
from clickscope.plans.sqlparts import CATEGORIES_SQL, KIND_SQL, cohort_sql, percent_sql, split_ids_sql, transitions_sql
from clickscope.sources.tables import ACTION_COLUMNS, Tables


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).user_visit_action


# ---------------------------------------------------------------- categories


def explode_action_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action labelled by kind, one row per category it names."""
    return act.explode_categories(
        _actions(spark, data_dir), keep=["session_id", "user_id", "action_time", "page_id"]
    )


EXPLODE_ACTION_CATEGORIES_SQL = f"""
SELECT session_id, user_id, action_time, page_id, {KIND_SQL} AS kind, unnest({CATEGORIES_SQL}) AS category_id
FROM user_visit_action WHERE {KIND_SQL} IS NOT NULL
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per category over the whole log."""
    return act.category_counts(_actions(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({EXPLODE_ACTION_CATEGORIES_SQL}) GROUP BY category_id
"""


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per (category, session) naming the category; a list names each id once."""
    return act.category_session_counts(_actions(spark, data_dir))


CATEGORY_SESSION_COUNTS_SQL = f"""
SELECT category_id, session_id, count(*) AS action_count FROM (
  SELECT session_id, unnest(list_distinct({CATEGORIES_SQL})) AS category_id
  FROM user_visit_action WHERE {KIND_SQL} IS NOT NULL)
GROUP BY 1, 2
"""


def category_top10_by_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each date's top n categories by clicks, orders, payments, ties by id text."""
    return act.top_categories(_actions(spark, data_dir), n, group_keys=["date"])


CATEGORY_TOP10_BY_DAY_SQL = f"""
SELECT date, category_id, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date
           ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rn
  FROM (SELECT date, category_id,
               count(*) FILTER (WHERE kind = 'click') AS click_count,
               count(*) FILTER (WHERE kind = 'order') AS order_count,
               count(*) FILTER (WHERE kind = 'pay') AS pay_count
        FROM (SELECT date, {KIND_SQL} AS kind, unnest({CATEGORIES_SQL}) AS category_id
              FROM user_visit_action WHERE {KIND_SQL} IS NOT NULL)
        GROUP BY 1, 2))
WHERE rn <= 10
"""


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: orders per click and payments per order (NULL when the divisor is 0)."""
    c = act.category_counts(_actions(spark, data_dir))
    return c.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("order_rate"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pay_rate"),
    )


CATEGORY_CONVERSION_RATES_SQL = f"""
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count > 0 THEN order_count / click_count END AS order_rate,
       CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_rate
FROM ({CATEGORY_COUNTS_SQL})
"""


# ---------------------------------------------------------------- products


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per product id text, with its catalogue name.

    A row contributes a click when it clicks a product and an order or a
    payment per item of its product lists, independently of its kind.
    """
    t = Tables(spark, data_dir)
    a = t.user_visit_action
    item = "struct<kind:string,product_id:string>"
    clicks = F.when(
        F.col("click_product_id") > -1,
        F.array(F.struct(F.lit("click").alias("kind"), F.col("click_product_id").cast("string").alias("product_id"))),
    ).otherwise(F.array().cast(f"array<{item}>"))

    def listed(col: str, kind: str):
        return F.transform(
            F.coalesce(split_ids(col), F.array().cast("array<string>")),
            lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("product_id")),
        )

    items = a.select(
        F.explode(F.concat(clicks, listed("order_product_ids", "order"), listed("pay_product_ids", "pay"))).alias("i")
    ).select("i.*")
    counts = items.groupBy("product_id").agg(
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(F.col("kind") == "pay").alias("pays"),
    )
    names = t.product_info.select(F.col("product_id").cast("string").alias("product_id"), "product_name")
    return counts.join(names, "product_id", "left").select("product_id", "product_name", "clicks", "orders", "pays")


PRODUCT_ACTION_COUNTS_SQL = f"""
WITH i AS (
  SELECT 'click' AS kind, CAST(click_product_id AS VARCHAR) AS product_id FROM user_visit_action WHERE click_product_id > -1
  UNION ALL SELECT 'order', unnest({split_ids_sql('order_product_ids')}) FROM user_visit_action WHERE order_product_ids IS NOT NULL
  UNION ALL SELECT 'pay', unnest({split_ids_sql('pay_product_ids')}) FROM user_visit_action WHERE pay_product_ids IS NOT NULL)
SELECT i.product_id, p.product_name,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS pays
FROM i LEFT JOIN product_info p ON CAST(p.product_id AS VARCHAR) = i.product_id
GROUP BY i.product_id, p.product_name
"""


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names held by several product ids, with those ids and their clicks."""
    t = Tables(spark, data_dir)
    shared = (
        t.product_info.groupBy("product_name")
        .agg(F.count("*").alias("ids"), F.array_sort(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("ids") >= 2)
    )
    members = t.product_info.select("product_id", "product_name").join(
        shared.select("product_name"), "product_name", "left_semi"
    )
    clicks = (
        t.user_visit_action.where(F.col("click_product_id").isNotNull())
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("n"))
        .join(members, "product_id", "inner")
        .groupBy("product_name")
        .agg(F.sum("n").alias("clicks"))
    )
    return shared.join(clicks, "product_name", "left").select(
        "product_name", "ids", "product_ids", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")
    )


PRODUCT_NAME_COLLISIONS_SQL = """
WITH s AS (SELECT product_name, count(*) AS ids, list_sort(list(product_id)) AS product_ids
           FROM product_info GROUP BY 1 HAVING count(*) >= 2)
SELECT s.product_name, s.ids, s.product_ids,
       (SELECT count(*) FROM user_visit_action a JOIN product_info p ON a.click_product_id = p.product_id
        WHERE p.product_name = s.product_name) AS clicks
FROM s
"""


# ---------------------------------------------------------------- pages


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct sessions per page."""
    return _actions(spark, data_dir).groupBy("page_id").agg(
        F.count("*").alias("views"), F.count_distinct("session_id").alias("sessions")
    )


PAGE_VIEW_COUNTS_SQL = """
SELECT page_id, count(*) AS views, count(DISTINCT session_id) AS sessions FROM user_visit_action GROUP BY 1
"""


def _with_share(moves: DataFrame) -> DataFrame:
    w = Window.partitionBy("from_page")
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between neighbouring actions of each session, per (from_page, to_page), with share."""
    return _with_share(transition_counts(_actions(spark, data_dir))).select(
        "from_page", "to_page", "transitions", "share"
    )


PAGE_TRANSITION_COUNTS_SQL = f"""
WITH m AS (SELECT from_page, to_page, count(*) AS transitions
           FROM ({transitions_sql('SELECT * FROM user_visit_action')}) WHERE to_page IS NOT NULL GROUP BY 1, 2)
SELECT from_page, to_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM m
"""


def page_next_top3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each page, the n most frequent next pages (ties by page id) with share and rank."""
    moves = _with_share(transition_counts(_actions(spark, data_dir)))
    top = top_n_per_group(
        moves, ["from_page"], [F.col("transitions").desc(), F.col("to_page").asc()], n, rank_col="rank"
    )
    return top.select("from_page", "to_page", "transitions", "share", F.col("rank").cast("int"))


PAGE_NEXT_TOP3_SQL = f"""
SELECT from_page, to_page, transitions, share, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY from_page ORDER BY transitions DESC, to_page) AS rk
  FROM ({PAGE_TRANSITION_COUNTS_SQL}))
WHERE rk <= 3
"""


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: actions with a next action in their session, mean and max whole seconds until it."""
    d = dwell_steps(_actions(spark, data_dir))
    return d.select(
        "page_id",
        "actions",
        (F.col("dwell_sum") / F.col("actions")).alias("avg_dwell_seconds"),
        F.col("dwell_max").cast("bigint").alias("max_dwell_seconds"),
    )


PAGE_DWELL_TIME_SQL = """
WITH o AS (SELECT page_id, epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS t,
                  lead(epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
                    OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nt
           FROM user_visit_action)
SELECT page_id, count(*) AS actions, avg(nt - t) AS avg_dwell_seconds, CAST(max(nt - t) AS BIGINT) AS max_dwell_seconds
FROM o WHERE nt IS NOT NULL GROUP BY 1
"""


def page_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: views, sessions ending there, and exits per view."""
    a = _actions(spark, data_dir)
    views = a.groupBy("page_id").agg(F.count("*").alias("views"))
    return views.join(session_exits(a), "page_id", "left").select(
        "page_id",
        "views",
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        (F.coalesce("exits", F.lit(0)) / F.col("views")).alias("exit_rate"),
    )


PAGE_EXIT_RATES_SQL = """
WITH l AS (SELECT session_id, arg_max(page_id, (action_time, page_id)) AS page_id FROM user_visit_action GROUP BY 1),
e AS (SELECT page_id, count(*) AS exits FROM l GROUP BY 1),
v AS (SELECT page_id, count(*) AS views FROM user_visit_action GROUP BY 1)
SELECT v.page_id, v.views, coalesce(e.exits, 0) AS exits, coalesce(e.exits, 0) / v.views AS exit_rate
FROM v LEFT JOIN e ON v.page_id = e.page_id
"""


def funnel_session_completion(spark: SparkSession, data_dir: str, funnel=(1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Sessions passing each step of an ordered page funnel, other pages allowed in between."""
    return funnel_completion(_actions(spark, data_dir), list(funnel))


def page_conversion_by_professional(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, start_age=20, end_age=50, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Flow conversion within each profession of the cohort's admitting user rows (ratio as double)."""
    cohort = load_cohort(spark, data_dir, start_date, end_date, start_age, end_age, user_columns=["professional"])
    conv = page_conversion(cohort, flow_steps(spark, flow), group_keys=["professional"], step_keys=[])
    return conv.select("professional", "page_flow", "transitions", "views", F.col("ratio").alias("rate"))


PAGE_CONVERSION_BY_PROFESSIONAL_SQL = f"""
WITH k AS (SELECT * FROM ({cohort_sql(extra_user_cols='u.professional')})
           WHERE CAST(page_id AS VARCHAR) IN ('1','2','3','4','5','6','7')),
t AS (SELECT professional, page_id AS from_page,
             lead(page_id) OVER (PARTITION BY professional, session_id ORDER BY action_time, page_id) AS to_page FROM k),
m AS (SELECT professional, from_page, to_page, count(*) AS n FROM t WHERE to_page IS NOT NULL GROUP BY ALL),
v AS (SELECT professional, page_id, count(*) AS views FROM k GROUP BY ALL)
SELECT m.professional, CAST(m.from_page AS VARCHAR) || '->' || CAST(m.to_page AS VARCHAR) AS page_flow,
       m.n AS transitions, v.views, m.n / v.views AS rate
FROM m JOIN v ON v.professional IS NOT DISTINCT FROM m.professional AND v.page_id = m.from_page
WHERE m.to_page = m.from_page + 1 AND m.from_page BETWEEN 1 AND 6
"""


def page_conversion_by_day(spark: SparkSession, data_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """Flow conversion within each date partition of the whole log: date, page_flow, counts, rate.

    Sessions are ordered within each date, so a session crossing midnight
    contributes to both days separately; the rate is percent text as in
    the cohort report.
    """
    conv = page_conversion(_actions(spark, data_dir), flow_steps(spark, flow), group_keys=["date"], step_keys=[])
    return conv.select("date", "page_flow", "transitions", "views", format_percent("ratio").alias("rate"))


PAGE_CONVERSION_BY_DAY_SQL = f"""
WITH k AS (SELECT * FROM user_visit_action WHERE CAST(page_id AS VARCHAR) IN ('1','2','3','4','5','6','7')),
t AS (SELECT date, page_id AS from_page,
             lead(page_id) OVER (PARTITION BY date, session_id ORDER BY action_time, page_id) AS to_page FROM k),
m AS (SELECT date, from_page, to_page, count(*) AS n FROM t WHERE to_page IS NOT NULL GROUP BY ALL),
v AS (SELECT date, page_id, count(*) AS views FROM k GROUP BY ALL)
SELECT m.date, CAST(m.from_page AS VARCHAR) || '->' || CAST(m.to_page AS VARCHAR) AS page_flow,
       m.n AS transitions, v.views, {percent_sql('m.n / v.views')} AS rate
FROM m JOIN v ON v.date = m.date AND v.page_id = m.from_page
WHERE m.to_page = m.from_page + 1 AND m.from_page BETWEEN 1 AND 6
"""


def category_session_top10_by_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each date's top n categories, the n sessions with most actions of that date naming it."""
    a = _actions(spark, data_dir)
    top = act.top_categories(a, n, group_keys=["date"])
    return act.top_category_sessions(a, top, n, group_keys=["date"])


CATEGORY_SESSION_TOP10_BY_DAY_SQL = f"""
WITH top AS ({CATEGORY_TOP10_BY_DAY_SQL}),
e AS (SELECT date, session_id, unnest(list_distinct({CATEGORIES_SQL})) AS category_id
      FROM user_visit_action WHERE {KIND_SQL} IS NOT NULL),
cnt AS (SELECT e.date, e.category_id, e.session_id, count(*) AS click_count FROM e
        JOIN top t ON t.date = e.date AND t.category_id = e.category_id GROUP BY 1, 2, 3)
SELECT date, category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, category_id ORDER BY click_count DESC, session_id) AS rn FROM cnt)
WHERE rn <= 10
"""


# ---------------------------------------------------------------- sessions and users


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, time span, length, distinct pages and action mix."""
    a = _actions(spark, data_dir).withColumn("kind", action_kind())
    s = a.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count("*").alias("actions"),
        F.count_distinct("page_id").alias("pages"),
        F.count("search_keyword").alias("searches"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(F.col("kind") == "pay").alias("pays"),
    )
    return s.select(
        "session_id",
        "user_id",
        "first_time",
        "last_time",
        (text_seconds("last_time") - text_seconds("first_time")).alias("duration_seconds"),
        "actions",
        "pages",
        "searches",
        "clicks",
        "orders",
        "pays",
    )


SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       CAST(epoch(strptime(max(action_time), '%Y-%m-%d %H:%M:%S'))
            - epoch(strptime(min(action_time), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS duration_seconds,
       count(*) AS actions, count(DISTINCT page_id) AS pages, count(search_keyword) AS searches,
       count(*) FILTER (WHERE {KIND_SQL} = 'click') AS clicks,
       count(*) FILTER (WHERE {KIND_SQL} = 'order') AS orders,
       count(*) FILTER (WHERE {KIND_SQL} = 'pay') AS pays
FROM user_visit_action GROUP BY session_id
"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and date: actions, sessions, first and last action time."""
    return _actions(spark, data_dir).groupBy("user_id", "date").agg(
        F.count("*").alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"),
    )


USER_DAILY_ACTIVITY_SQL = """
SELECT user_id, date, count(*) AS actions, count(DISTINCT session_id) AS sessions,
       min(action_time) AS first_action_time, max(action_time) AS last_action_time
FROM user_visit_action GROUP BY 1, 2
"""


def user_return_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: active non-guest users, how many are active again the next calendar day, and the rate."""
    ud = _actions(spark, data_dir).where(F.col("user_id") != 0).select("user_id", "date").distinct()
    nxt = ud.select("user_id", F.col("date").alias("next_day"), F.lit(1).alias("back"))
    joined = ud.withColumn("next_day", F.date_add(F.col("date").try_cast("date"), 1).cast("string")).join(
        nxt, ["user_id", "next_day"], "left"
    )
    return joined.groupBy("date").agg(
        F.count("*").alias("active_users"), F.count("back").alias("returned")
    ).withColumn("return_rate", F.col("returned") / F.col("active_users"))


USER_RETURN_RATE_DAILY_SQL = """
WITH ud AS (SELECT DISTINCT user_id, date FROM user_visit_action WHERE user_id <> 0)
SELECT a.date, count(*) AS active_users, count(b.user_id) AS returned, count(b.user_id) / count(*) AS return_rate
FROM ud a LEFT JOIN ud b ON a.user_id = b.user_id
  AND b.date = strftime(CAST(a.date AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY a.date
"""


def cohort_profile_rollup(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, start_age=20, end_age=50
) -> DataFrame:
    """Cohort actions and users by profession and gender, with profession subtotals and a total."""
    cohort = load_cohort(
        spark, data_dir, start_date, end_date, start_age, end_age, user_columns=["professional", "gender"]
    )
    r = cohort.rollup("professional", "gender").agg(
        F.count("*").alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return r.select("professional", "gender", level.alias("level"), "actions", "users")


COHORT_PROFILE_ROLLUP_SQL = f"""
WITH c AS ({cohort_sql(extra_user_cols='u.professional, u.gender')})
SELECT professional, gender, 0 AS level, count(*) AS actions, count(DISTINCT user_id) AS users FROM c GROUP BY 1, 2
UNION ALL SELECT professional, NULL, 1, count(*), count(DISTINCT user_id) FROM c GROUP BY 1
UNION ALL SELECT NULL, NULL, 2, count(*), count(DISTINCT user_id) FROM c
"""


# ---------------------------------------------------------------- time and search


def action_kind_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of action time ('yyyy-MM-dd HH'): searches, clicks, orders, payments and other rows."""
    a = _actions(spark, data_dir).select(
        F.substring("action_time", 1, 13).alias("hour"), action_kind().alias("kind"), "search_keyword"
    )
    no_kind = F.col("kind").isNull()
    return a.groupBy("hour").agg(
        F.count_if(no_kind & F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(F.col("kind") == "pay").alias("pays"),
        F.count_if(no_kind & F.col("search_keyword").isNull()).alias("other"),
    )


ACTION_KIND_HOURLY_SQL = f"""
SELECT substr(action_time, 1, 13) AS hour,
       count(*) FILTER (WHERE {KIND_SQL} IS NULL AND search_keyword IS NOT NULL) AS searches,
       count(*) FILTER (WHERE {KIND_SQL} = 'click') AS clicks,
       count(*) FILTER (WHERE {KIND_SQL} = 'order') AS orders,
       count(*) FILTER (WHERE {KIND_SQL} = 'pay') AS pays,
       count(*) FILTER (WHERE {KIND_SQL} IS NULL AND search_keyword IS NULL) AS other
FROM user_visit_action GROUP BY 1
"""

KEYWORD_SQL = (
    "lower(regexp_replace(search_keyword, "
    "'^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g'))"
)


def search_keyword_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each date's n most searched keywords, case and surrounding white space ignored."""
    k = (
        _actions(spark, data_dir)
        .where(F.col("search_keyword").isNotNull())
        .select("date", normalize_keyword("search_keyword").alias("keyword"))
        .where(F.col("keyword") != "")
    )
    counts = k.groupBy("date", "keyword").agg(F.count("*").alias("searches"))
    top = top_n_per_group(counts, ["date"], [F.col("searches").desc(), F.col("keyword").asc()], n, rank_col="rank")
    return top.select("date", "keyword", "searches", F.col("rank").cast("int"))


SEARCH_KEYWORD_TOP_SQL = f"""
WITH k AS (SELECT date, {KEYWORD_SQL} AS keyword FROM user_visit_action WHERE search_keyword IS NOT NULL),
c AS (SELECT date, keyword, count(*) AS searches FROM k WHERE keyword <> '' GROUP BY 1, 2)
SELECT date, keyword, searches, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY searches DESC, keyword) AS rk FROM c)
WHERE rk <= 10
"""


def search_to_click_conversion(spark: SparkSession, data_dir: str, within_seconds: int = 60) -> DataFrame:
    """Per normalised keyword: searches, those followed by a click in the session within a minute, rate.

    Each search needs the first click at or after it in its session. That
    is a window minimum over the session's rows in time order, computed per
    (session, minute bucket) so a long session spreads over many tasks;
    a search whose bucket has no later click looks at the first click of
    the next bucket, the only other place a click within the next 60
    seconds can be. No search-click pairs are formed.
    """
    a = _actions(spark, data_dir).select(
        "session_id", "search_keyword", action_kind().alias("kind"), text_seconds("action_time").alias("ts")
    )
    bucket = F.floor(F.col("ts") / within_seconds)
    searches = (
        a.where(F.col("search_keyword").isNotNull())
        .select("session_id", "ts", normalize_keyword("search_keyword").alias("keyword"))
        .where(F.col("keyword") != "")
        .groupBy("session_id", "ts", "keyword")
        .agg(F.count("*").alias("n"))
    )
    clicks = a.where((F.col("kind") == "click") & F.col("ts").isNotNull()).select("session_id", "ts").distinct()
    rows = searches.select("session_id", "ts", "keyword", "n", F.lit(None).cast("bigint").alias("click_ts")).unionByName(
        clicks.select(
            "session_id",
            "ts",
            F.lit(None).cast("string").alias("keyword"),
            F.lit(0).cast("bigint").alias("n"),
            F.col("ts").alias("click_ts"),
        )
    ).withColumn("bucket", bucket)
    w = (
        Window.partitionBy("session_id", "bucket")
        .orderBy("ts")
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    nearest = rows.withColumn("next_click", F.min("click_ts").over(w)).where(F.col("keyword").isNotNull())
    firsts = clicks.groupBy("session_id", (bucket - 1).alias("bucket")).agg(F.min("ts").alias("following_click"))
    joined = nearest.join(firsts, ["session_id", "bucket"], "left")
    delay = F.coalesce(F.col("next_click"), F.col("following_click")) - F.col("ts")
    converted = delay.isNotNull() & (delay <= within_seconds)
    return (
        joined.groupBy("keyword")
        .agg(F.sum("n").alias("searches"), F.sum(F.when(converted, F.col("n")).otherwise(0)).alias("converted"))
        .select(
            "keyword",
            F.col("searches").cast("bigint"),
            F.col("converted").cast("bigint"),
            (F.col("converted") / F.col("searches")).alias("rate"),
        )
    )


SEARCH_TO_CLICK_CONVERSION_SQL = f"""
WITH a AS (SELECT *, epoch(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM user_visit_action),
s AS (SELECT session_id, ts, {KEYWORD_SQL} AS keyword FROM a WHERE search_keyword IS NOT NULL),
c AS (SELECT DISTINCT session_id, ts FROM a WHERE {KIND_SQL} = 'click'),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM c WHERE c.session_id = s.session_id AND c.ts >= s.ts AND c.ts <= s.ts + 60) AS conv
      FROM s WHERE keyword <> '')
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate
FROM f GROUP BY 1
"""


# ---------------------------------------------------------------- data quality


def late_landed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose date partition differs from the day of their action time, per (date, action_day)."""
    a = _actions(spark, data_dir).withColumn("action_day", F.substring("action_time", 1, 10))
    return (
        a.where(F.col("date") != F.col("action_day"))
        .groupBy("date", "action_day")
        .agg(F.count("*").alias("rows"), F.count_distinct("session_id").alias("sessions"))
    )


LATE_LANDED_ACTIONS_SQL = """
SELECT date, substr(action_time, 1, 10) AS action_day, count(*) AS rows, count(DISTINCT session_id) AS sessions
FROM user_visit_action WHERE date <> substr(action_time, 1, 10) GROUP BY 1, 2
"""


def duplicate_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows logged more than once (all 13 columns equal, NULL equal to NULL) and their copies."""
    actions = _actions(spark, data_dir)
    return (
        actions.repartition(tasks_for(actions), *COPY_KEYS)
        .groupBy(*ACTION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_ACTION_ROWS_SQL = f"""
SELECT {', '.join(ACTION_COLUMNS)}, count(*) AS copies FROM user_visit_action GROUP BY ALL HAVING count(*) >= 2
"""


def user_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several profile rows: how many rows, distinct versions and distinct ages."""
    u = Tables(spark, data_dir).user_info
    versions = u.groupBy(*u.columns).agg(F.count("*").alias("n"))
    return (
        versions.groupBy("user_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count("*").alias("versions"),
            F.count_distinct("age").alias("ages"),
        )
        .where(F.col("rows") >= 2)
        .select("user_id", F.col("rows").cast("bigint"), "versions", "ages")
    )


USER_PROFILE_CONFLICTS_SQL = """
WITH v AS (SELECT user_id, username, name, age, professional, gender, count(*) AS n FROM user_info GROUP BY ALL)
SELECT user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(DISTINCT age) AS ages
FROM v GROUP BY 1 HAVING sum(n) >= 2
"""


def _unlisted_ids(actions: DataFrame, column: str, listed: DataFrame, reason: str) -> DataFrame:
    """Rows and distinct ids of ``column`` that ``listed`` lacks; NULL counts as an id that is never listed."""
    counted = actions.groupBy(column).agg(F.count("*").alias("n"))
    return counted.join(listed, column, "left_anti").agg(
        F.lit(reason).alias("reason"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("ids")
    )


def orphan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose user, city or clicked product has no dimension row, per reason (all three listed)."""
    t = Tables(spark, data_dir)
    actions = t.user_visit_action
    products = t.product_info.select(F.col("product_id").alias("click_product_id"))
    return (
        _unlisted_ids(actions, "user_id", t.user_info.select("user_id"), "unknown_user")
        .unionByName(_unlisted_ids(actions, "city_id", t.city_info.select("city_id"), "unknown_city"))
        .unionByName(_unlisted_ids(actions.where(F.col("click_product_id") > -1), "click_product_id", products, "unknown_product"))
    )


ORPHAN_ACTIONS_SQL = """
WITH f AS (
  SELECT a.user_id, a.city_id, a.click_product_id,
         a.user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) OR a.user_id IS NULL AS bad_user,
         a.city_id IS NULL OR a.city_id NOT IN (SELECT city_id FROM city_info WHERE city_id IS NOT NULL) AS bad_city,
         a.click_product_id IS NOT NULL AND a.click_product_id > -1
           AND a.click_product_id NOT IN (SELECT product_id FROM product_info WHERE product_id IS NOT NULL) AS bad_product
  FROM user_visit_action a)
SELECT 'unknown_user' AS reason, count(*) FILTER (WHERE bad_user) AS rows,
       count(DISTINCT user_id) FILTER (WHERE bad_user) + max(CASE WHEN bad_user AND user_id IS NULL THEN 1 ELSE 0 END) AS ids FROM f
UNION ALL
SELECT 'unknown_city', count(*) FILTER (WHERE bad_city),
       count(DISTINCT city_id) FILTER (WHERE bad_city) + max(CASE WHEN bad_city AND city_id IS NULL THEN 1 ELSE 0 END) FROM f
UNION ALL
SELECT 'unknown_product', count(*) FILTER (WHERE bad_product),
       count(DISTINCT click_product_id) FILTER (WHERE bad_product)
       + max(CASE WHEN bad_product AND click_product_id IS NULL THEN 1 ELSE 0 END) FROM f
"""


def area_city_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined product clicks by (area, city), per area, and in total, with distinct product names."""
    from clickscope.operators.areas import enrich_clicks

    t = Tables(spark, data_dir)
    clicks = enrich_clicks(t.user_visit_action, t.city_info, t.product_info)
    r = clicks.rollup("area", "city_name").agg(
        F.count("*").alias("clicks"),
        F.count_distinct("product_name").alias("products"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return r.select("area", "city_name", level.alias("level"), "clicks", "products")


AREA_CITY_CLICK_ROLLUP_SQL = """
WITH j AS (SELECT c.area, c.city_name, p.product_name
           FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
           JOIN product_info p ON a.click_product_id = p.product_id WHERE a.click_product_id > -1)
SELECT area, city_name, 0 AS level, count(*) AS clicks, count(DISTINCT product_name) AS products FROM j GROUP BY 1, 2
UNION ALL SELECT area, NULL, 1, count(*), count(DISTINCT product_name) FROM j GROUP BY 1
UNION ALL SELECT NULL, NULL, 2, count(*), count(DISTINCT product_name) FROM j
"""
