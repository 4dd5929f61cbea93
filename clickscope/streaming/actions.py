"""Structured Streaming jobs over the user action log.

Actions may arrive in any order and batching. Running aggregates live in
Spark's state store (update mode) and are written per micro-batch into
replay-safe keyed tables (:mod:`clickscope.streaming.keyed`); reports that
rank or divide over the whole state are republished after each batch
from those tables.

The page-conversion job keeps each session's kept steps so that a late
action is placed at its time within its session: a batch recomputes the
moves of the sessions it touches and adds the difference to running
per-step totals, so its work follows the batch, not the whole history.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.columns import action_kind, format_percent
from clickscope.operators import actions as act
from clickscope.operators.areas import area_top_products, enrich_clicks, products_from_city_counts
from clickscope.operators.funnel import DEFAULT_FLOW, flow_steps
from clickscope.operators.sequences import pairs_from_steps
from clickscope.sources.tables import Tables, stream_table
from clickscope.streaming import keyed
from clickscope.streaming.runner import AVAILABLE_NOW, default_state_partitions, run_until_done, start_foreach_batch


def action_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The action log of a data folder as a file stream under its declared schema."""
    return stream_table(spark, data_dir, "user_visit_action", max_files_per_trigger)


def _write_changes(out_dir: str, keys: list[str], schema: T.StructType):
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.update_table(batch, f"{out_dir}/table", batch_id, keys, schema)

    return handle


# ---------------------------------------------------------------- categories

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("pay_count", T.LongType()),
    ]
)


def start_category_counts(
    actions: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running click, order and payment counts per category; each batch writes the categories it changed."""
    counts = act.category_counts(actions)
    return start_foreach_batch(
        counts,
        f"{out_dir}/checkpoint",
        _write_changes(out_dir, ["category_id"], CATEGORY_SCHEMA),
        trigger,
        output_mode="update",
        state_partitions=state_partitions,
    )


def live_category_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts after the whole action log has streamed through."""
    out = keyed.new_work_dir(spark, "live_category_counts")
    parts = default_state_partitions(spark)
    run_until_done(start_category_counts(action_stream(spark, data_dir), out, AVAILABLE_NOW, state_partitions=parts))
    return keyed.read_latest(spark, f"{out}/table", ["category_id"], CATEGORY_SCHEMA)


# ---------------------------------------------------------------- sessions

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_time", T.StringType()),
        T.StructField("last_time", T.StringType()),
        T.StructField("actions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("pays", T.LongType()),
    ]
)


def start_session_activity(
    actions: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running summary per session, open sessions included; each batch writes the sessions it changed."""
    kind = action_kind()
    summary = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count("*").alias("actions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "order").alias("orders"),
        F.count_if(kind == "pay").alias("pays"),
    )
    return start_foreach_batch(
        summary,
        f"{out_dir}/checkpoint",
        _write_changes(out_dir, ["session_id"], SESSION_SCHEMA),
        trigger,
        output_mode="update",
        state_partitions=state_partitions,
    )


SESSION_ACTIVITY_SQL = """
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       count(*) AS actions,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS clicks,
       count(*) FILTER (WHERE (click_category_id IS NULL OR click_category_id = -1)
                          AND order_category_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL
                          AND pay_category_ids IS NOT NULL) AS pays
FROM user_visit_action GROUP BY session_id
"""


def session_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session summaries after the whole action log has streamed through."""
    out = keyed.new_work_dir(spark, "session_activity")
    parts = default_state_partitions(spark)
    run_until_done(start_session_activity(action_stream(spark, data_dir), out, AVAILABLE_NOW, state_partitions=parts))
    return keyed.read_latest(spark, f"{out}/table", ["session_id"], SESSION_SCHEMA)


# ---------------------------------------------------------------- area top three

CITY_KEYS = ["area", "product_name", "city_name"]
CITY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CITY_KEYS] + [T.StructField("n", T.LongType())]
)
AREA_TOP_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("remark", T.StringType()),
    ]
)


def start_area_top3(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    out_dir: str,
    n: int = 3,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-city product clicks per area running and republish the area top ``n`` after each batch.

    The stream joins the static city and product catalogues; the per-city
    table is bounded by areas x product names x cities, so re-ranking it
    each batch costs the same however long the stream has run.
    """
    spark = actions.sparkSession
    per_city = enrich_clicks(actions, cities, products).groupBy(*CITY_KEYS).agg(F.count("*").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.update_table(batch, f"{out_dir}/cities", batch_id, CITY_KEYS, CITY_SCHEMA)
        table = keyed.read_latest(spark, f"{out_dir}/cities", CITY_KEYS, CITY_SCHEMA, before=batch_id + 1)
        top = area_top_products(products_from_city_counts(table), n).select(*AREA_TOP_SCHEMA.fieldNames())
        keyed.write_batch(top, f"{out_dir}/published", batch_id)

    return start_foreach_batch(
        per_city,
        f"{out_dir}/checkpoint",
        handle,
        trigger,
        output_mode="update",
        state_partitions=state_partitions,
    )


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table the newest micro-batch published under ``path``."""
    return keyed.read_newest_batch(spark, path, schema)


def live_area_top3_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area top three after the whole action log has streamed through."""
    t = Tables(spark, data_dir)
    out = keyed.new_work_dir(spark, "live_area_top3")
    parts = default_state_partitions(spark)
    query = start_area_top3(
        action_stream(spark, data_dir), t.city_info, t.product_info, out, trigger=AVAILABLE_NOW, state_partitions=parts
    )
    run_until_done(query)
    return read_published(spark, f"{out}/published", AREA_TOP_SCHEMA)


# ---------------------------------------------------------------- page conversion

STEP_KEYS = ["session_id", "action_time", "page_id"]
STEP_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("copies", T.LongType()),
    ]
)
MOVE_KEYS = ["session_id", "from_page", "to_page"]
MOVE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
        T.StructField("moves", T.LongType()),
    ]
)
TOTAL_SCHEMA = T.StructType(
    [
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
        T.StructField("transitions", T.LongType()),
    ]
)
VIEW_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("views", T.LongType())])
RATE_SCHEMA = T.StructType([T.StructField("page_flow", T.StringType()), T.StructField("rate", T.StringType())])


def _add(delta: DataFrame, old: DataFrame, keys: list[str], value: str, how: str = "left") -> DataFrame:
    """``old + delta`` per key for the keys in ``delta`` (absent old counts as 0), or with "full" for all keys, with ``_d``."""
    both = delta.join(old.select(*keys, F.col(value).alias("_old")), keys, how)
    total = F.coalesce("_old", F.lit(0)) + F.coalesce("_d", F.lit(0))
    return both.select(*keys, total.cast("bigint").alias(value), *(["_d"] if how == "full" else []))


def start_page_conversion(
    actions: DataFrame,
    users: DataFrame,
    out_dir: str,
    flow: str = DEFAULT_FLOW,
    start_date: str | None = None,
    end_date: str | None = None,
    start_age: int | None = 20,
    end_age: int | None = 50,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the flow's step conversion rates current while cohort actions stream in.

    Per micro-batch: fold the batch's kept actions into the session step
    table, recompute the moves of the touched sessions from their steps,
    add (new - old) moves to the per-step totals and the batch's rows to
    the page views, and republish the rates.
    """
    spark = actions.sparkSession
    steps_of_flow = flow_steps(spark, flow).dropDuplicates(["from_page", "to_page"])
    pages = [r[0] for r in steps_of_flow.select(F.explode(F.array("from_page", "to_page"))).distinct().collect()]
    cohort = act.cohort_actions(actions, users, start_date, end_date, start_age, end_age)
    kept = cohort.where(F.col("page_id").cast("string").isin(pages)).select(*STEP_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as kept_frames:

            def keep(df: DataFrame) -> DataFrame:
                kept_frames.callback(df.unpersist)
                return df.persist(StorageLevel.DISK_ONLY)

            add = keep(batch.groupBy(*STEP_KEYS).agg(F.count("*").alias("_d")))
            touched = add.select("session_id").distinct()
            old_steps = keyed.read_latest(spark, f"{out_dir}/steps", STEP_KEYS, STEP_SCHEMA, before=batch_id).join(
                touched, "session_id", "left_semi"
            )
            # Kept, as both tables' new rows are written and read on: stored steps and moves are then read once a batch.
            # On disk, as tasks need the memory to sort.
            steps_now = keep(_add(add, old_steps, STEP_KEYS, "copies", "full"))
            changed_steps = steps_now.where(F.col("_d").isNotNull())
            keyed.update_table(changed_steps.drop("_d"), f"{out_dir}/steps", batch_id, STEP_KEYS, STEP_SCHEMA)
            new_moves = pairs_from_steps(steps_now, ["session_id"]).groupBy(*MOVE_KEYS).agg(F.sum("moves").alias("new"))
            old_moves = keyed.read_latest(spark, f"{out_dir}/moves", MOVE_KEYS, MOVE_SCHEMA, before=batch_id).join(
                touched, "session_id", "left_semi"
            )
            both = keep(new_moves.join(old_moves.withColumnRenamed("moves", "old"), MOVE_KEYS, "full"))
            keyed.update_table(
                both.select(*MOVE_KEYS, F.coalesce("new", F.lit(0)).cast("bigint").alias("moves")),
                f"{out_dir}/moves",
                batch_id,
                MOVE_KEYS,
                MOVE_SCHEMA,
            )
            delta = both.groupBy("from_page", "to_page").agg(
                (F.sum(F.coalesce("new", F.lit(0))) - F.sum(F.coalesce("old", F.lit(0)))).alias("_d")
            )
            step_keys = ["from_page", "to_page"]
            totals_old = keyed.read_latest(spark, f"{out_dir}/totals", step_keys, TOTAL_SCHEMA, before=batch_id)
            changed_totals = _add(delta, totals_old, step_keys, "transitions")
            keyed.update_table(changed_totals, f"{out_dir}/totals", batch_id, step_keys, TOTAL_SCHEMA)
            view_delta = add.groupBy("page_id").agg(F.sum("_d").alias("_d"))
            views_old = keyed.read_latest(spark, f"{out_dir}/views", ["page_id"], VIEW_SCHEMA, before=batch_id)
            changed_views = _add(view_delta, views_old, ["page_id"], "views")
            keyed.update_table(changed_views, f"{out_dir}/views", batch_id, ["page_id"], VIEW_SCHEMA)

            totals = keyed.read_latest(spark, f"{out_dir}/totals", step_keys, TOTAL_SCHEMA, before=batch_id + 1)
            views = keyed.read_latest(spark, f"{out_dir}/views", ["page_id"], VIEW_SCHEMA, before=batch_id + 1)
            rates = (
                totals.where(F.col("transitions") > 0)
                .select(
                    F.col("from_page").cast("string").alias("from_page"),
                    F.col("to_page").cast("string").alias("to_page"),
                    "transitions",
                )
                .join(F.broadcast(steps_of_flow), ["from_page", "to_page"])
                .join(views.select(F.col("page_id").cast("string").alias("from_page"), "views"), "from_page")
                .select("page_flow", format_percent(F.col("transitions") / F.col("views")).alias("rate"))
            )
            keyed.write_batch(rates, f"{out_dir}/published", batch_id)

    return start_foreach_batch(
        kept,
        f"{out_dir}/checkpoint",
        handle,
        trigger,
        state_partitions=state_partitions,
    )


def live_page_conversion_stream(spark: SparkSession, data_dir: str, flow: str = DEFAULT_FLOW) -> DataFrame:
    """The flow's conversion rates after the whole action log has streamed through."""
    t = Tables(spark, data_dir)
    out = keyed.new_work_dir(spark, "live_page_conversion")
    parts = default_state_partitions(spark)
    query = start_page_conversion(
        action_stream(spark, data_dir), t.user_info, out, flow, trigger=AVAILABLE_NOW, state_partitions=parts
    )
    run_until_done(query)
    return read_published(spark, f"{out}/published", RATE_SCHEMA)
