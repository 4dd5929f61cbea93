"""Report requests: parameter parsing and the offline run over every valid request.

A request row carries lenient JSON (keys may be unquoted). Parsing is a
column expression (``from_json`` with unquoted names allowed), so the
request table is validated where it lies; only the handful of valid
requests' bounds are later broadcast into the action scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import format_percent
from clickscope.operators import actions as act
from clickscope.operators.areas import area_product_counts, area_top_products, enrich_clicks
from clickscope.operators.funnel import page_conversion, request_flow_steps
from clickscope.sources.tables import Tables
from clickscope.sources.work import Rounds
from clickscope.sources.writers import store_report

PARAMS_FIELDS = "startDate:string,endDate:string,startAge:string,endAge:string,targetPageFlow:string"
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "mode": "PERMISSIVE",
}

# Reasons a request cannot run, in the order the checks are made.
NO_PARAMS = "no_params"
NOT_AN_OBJECT = "not_an_object"
BAD_START_DATE = "bad_start_date"
BAD_END_DATE = "bad_end_date"
BAD_START_AGE = "bad_start_age"
BAD_END_AGE = "bad_end_age"
NO_PAGE_FLOW = "no_page_flow"

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COHORT_COLUMNS = [
    "segment", "session_id", "page_id", "action_time", "click_category_id", "order_category_ids", "pay_category_ids"
]
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _date_ok(c: Column) -> Column:
    return _blank(c) | (c.rlike(DATE_TEXT) & c.try_cast("date").isNotNull())


def _int_ok(c: Column) -> Column:
    return _blank(c) | (c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull())


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed parameters of each request row, with ``valid`` and the first failed check."""
    # As the one item of a list, text with anything after its object doesn't parse.
    items = F.from_json(F.concat(F.lit("["), "params_json", F.lit("]")), f"array<struct<{PARAMS_FIELDS}>>", JSON_OPTIONS)
    parsed = requests.select("task_id", "params_json", items.alias("items")).withColumn("p", F.try_element_at("items", F.lit(1)))
    sd, ed, sa, ea, flow = (F.col(f"p.{k}") for k in ("startDate", "endDate", "startAge", "endAge", "targetPageFlow"))
    one_object = (
        F.col("p").isNotNull()
        & (F.size("items") == 1)
        & F.col("params_json").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    )
    reason = (
        F.when(F.col("params_json").isNull(), F.lit(NO_PARAMS))
        .when(~F.coalesce(one_object, F.lit(False)), F.lit(NOT_AN_OBJECT))
        .when(~_date_ok(sd), F.lit(BAD_START_DATE))
        .when(~_date_ok(ed), F.lit(BAD_END_DATE))
        .when(~_int_ok(sa), F.lit(BAD_START_AGE))
        .when(~_int_ok(ea), F.lit(BAD_END_AGE))
        .when(_blank(flow), F.lit(NO_PAGE_FLOW))
    )
    out = parsed.select(
        "task_id", reason.alias("reason"), sd.alias("sd"), ed.alias("ed"), sa.alias("sa"), ea.alias("ea"), flow.alias("flow")
    )
    ok = F.col("reason").isNull()

    def typed(c: Column, cast: str | None = None) -> Column:
        v = F.when(~_blank(c), c)
        return F.when(ok, v.cast(cast) if cast else v)

    return out.select(
        "task_id",
        ok.alias("valid"),
        "reason",
        typed(F.col("sd")).alias("start_date"),
        typed(F.col("ed")).alias("end_date"),
        typed(F.col("sa"), "int").alias("start_age"),
        typed(F.col("ea"), "int").alias("end_age"),
        F.when(ok, F.split("flow", ",")).alias("pages"),
    )


def parse_task_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report request with its typed bounds and page flow, or why it cannot run."""
    return parse_requests(Tables(spark, data_dir).task_condition)


def valid_requests(parsed: DataFrame) -> DataFrame:
    """The runnable requests: task_id, bounds and pages."""
    return parsed.where("valid").drop("valid", "reason")


def offline_reports(spark: SparkSession, data_dir: str, n: int = 10, top_products: int = 3) -> dict[str, DataFrame]:
    """All four reports for every valid request of the request table.

    The cohorts of all requests come out of one scan of the action log and
    are kept together, each action once with its segment (date and age), which
    tells the requests that want it; the category, session and funnel reports
    are then computed per ``task_id`` in single grouped plans rather than one
    job per request. The area report does
    not depend on a request and is computed once.

    Returns ``rejected`` (task_id, reason), ``categories``, ``sessions``,
    ``conversion`` (each keyed by task_id), ``areas`` and ``cohort``. The
    cohort is saved in the run's work folder before the first report.
    """
    t = Tables(spark, data_dir)
    parsed = parse_requests(t.task_condition)
    rounds = Rounds(spark, "offline-run")
    # Short numbers stand for the task ids until the reports are done, as most rows of the run carry one.
    ranked = valid_requests(parsed).withColumn("number", F.dense_rank().over(Window.orderBy("task_id")))
    numbered = rounds.save(ranked)
    requests = numbered.withColumn("task_id", F.col("number")).drop("number")
    names = F.broadcast(numbered.select("number", "task_id").distinct())

    def named(report: DataFrame) -> DataFrame:
        return report.withColumnRenamed("task_id", "number").join(names, "number").select(report.columns)

    # Only what the three cohort reports read, so the cohort saved for the
    # run is as narrow as possible.
    segments = rounds.save(act.request_segments(t.user_visit_action, t.user_info, requests))
    cohort = rounds.save(act.request_cohorts(t.user_visit_action, t.user_info, segments).select(*COHORT_COLUMNS))
    # Saved, as the session report needs the ranking too.
    top = rounds.save(act.request_top_categories(cohort, segments, n))
    sessions = act.top_category_sessions(cohort, top, n, ["task_id"], segments)
    steps = request_flow_steps(requests)
    conv = page_conversion(cohort, steps, ["task_id"], segments=segments)
    conversion = conv.select("task_id", "page_flow", format_percent("ratio").alias("rate"))
    clicks = enrich_clicks(t.user_visit_action, t.city_info, t.product_info)
    areas = area_top_products(area_product_counts(clicks), top_products).select(
        "area", "product_name", "click_count", "remark"
    )
    return {
        "rejected": parsed.where(~F.col("valid")).select("task_id", "reason"),
        "cohort": cohort,
        "categories": named(top),
        "sessions": named(sessions),
        "conversion": named(conversion),
        "areas": areas,
    }


def offline_task_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid request and store its reports and the rejected requests; returns the stored category ranking."""
    stored: dict[str, DataFrame] = {}
    run_offline_tasks(spark, data_dir, lambda name, df: stored.update({name: store_report(name, df)}))
    return stored["category_top10"]


def run_offline_tasks(spark: SparkSession, data_dir: str, sink) -> list[str]:
    """Run every valid request and hand each report to ``sink(name, df)``.

    Report names: rejected_requests,
    category_top10, category_top10_session_count, page_conversion_rate,
    area_click_top10. Returns the names handed over, in order.
    """
    reports = offline_reports(spark, data_dir)
    written = []
    for name, key in (
        ("rejected_requests", "rejected"),
        ("category_top10", "categories"),
        ("category_top10_session_count", "sessions"),
        ("page_conversion_rate", "conversion"),
        ("area_click_top10", "areas"),
    ):
        sink(name, reports[key])
        written.append(name)
    return written
