"""Action-log operators: cohort selection, kind labelling, category expansion and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import action_kind, kind_categories
from clickscope.operators.ranking import top_n_per_group
from clickscope.sources.tables import ACTION_COLUMNS


def _bound_set(value) -> bool:
    return value is not None and str(value) != ""


def filter_dates(actions: DataFrame, start_date: str | None, end_date: str | None) -> DataFrame:
    """Actions whose ``date`` text lies in [start_date, end_date]; a NULL or empty bound is skipped."""
    cond = F.lit(True)
    if _bound_set(start_date):
        cond = cond & (F.col("date") >= F.lit(str(start_date)))
    if _bound_set(end_date):
        cond = cond & (F.col("date") <= F.lit(str(end_date)))
    return actions.where(cond)


def filter_ages(users: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    """User rows with age in [start_age, end_age]; a bound that is NULL or <= 0 is skipped.

    A NULL age fails every active bound.
    """
    cond = F.lit(True)
    if start_age is not None and start_age > 0:
        cond = cond & (F.col("age") >= F.lit(int(start_age)))
    if end_age is not None and end_age > 0:
        cond = cond & (F.col("age") <= F.lit(int(end_age)))
    return users.where(cond)


def cohort_actions(
    actions: DataFrame,
    users: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    start_age: int | None = 20,
    end_age: int | None = 50,
    user_columns: Sequence[str] = (),
) -> DataFrame:
    """Actions in a date range by users in an age range, action columns only.

    An inner join on user_id: actions of users missing from ``users`` drop
    even without bounds, and an action repeats once per matching user row.
    ``user_columns`` carries extra columns of the admitting user row along
    (e.g. profession). The user side is projected to the join key first;
    Spark broadcasts it when its measured size is small and otherwise runs
    a sort-merge join, where adaptive execution splits a hot user.
    """
    kept_users = filter_ages(users, start_age, end_age).select("user_id", *user_columns)
    acts = filter_dates(actions, start_date, end_date)
    return acts.join(kept_users, "user_id", "inner").select(*ACTION_COLUMNS, *user_columns)


def _segment() -> Column:
    """What decides which requests want an action: its date and its user's age, as one text that is NULL without a date."""
    return F.concat("date", F.lit("/"), F.coalesce(F.col("age").cast("string"), F.lit("")))


def request_segments(actions: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """The segments (date and age) that each report request wants: task_id, date, segment.

    ``requests`` holds task_id, start_date, end_date, start_age, end_age with
    the same skipping rules as :func:`cohort_actions`. The bounds are resolved
    against the distinct dates of the log and ages of the users: requests x
    days x ages, bounded by the calendar, not by the log's volume.
    """
    r = requests.select("task_id", "start_date", "end_date", "start_age", "end_age")
    date_ok = (
        (F.col("start_date").isNull() | (F.col("start_date") == "") | (F.col("date") >= F.col("start_date")))
        & (F.col("end_date").isNull() | (F.col("end_date") == "") | (F.col("date") <= F.col("end_date")))
    )
    age_ok = (
        (F.coalesce(F.col("start_age"), F.lit(0)) <= 0) | (F.col("age") >= F.col("start_age"))
    ) & ((F.coalesce(F.col("end_age"), F.lit(0)) <= 0) | (F.col("age") <= F.col("end_age")))
    dates = actions.where(F.col("date").isNotNull()).select("date").distinct()
    ages = users.select("age").distinct()
    dated = dates.join(F.broadcast(r), date_ok, "inner")
    return ages.join(F.broadcast(dated), age_ok, "inner").select("task_id", "date", _segment().alias("segment"))


def request_cohorts(actions: DataFrame, users: DataFrame, segments: DataFrame) -> DataFrame:
    """The actions that any of several report requests wants, with their ``segment``.

    ``segments`` (:func:`request_segments`) tells which requests want a
    segment, so an action stands here once per matching user row, however
    many requests want it. The log is first met by date, which a
    date-partitioned table can use to skip partitions no request wants.
    """
    dated = actions.join(F.broadcast(segments.select("date").distinct()), "date", "left_semi")
    tagged = dated.join(users.select("user_id", "age"), "user_id", "inner").withColumn("segment", _segment())
    return tagged.join(F.broadcast(segments.select("segment").distinct()), "segment", "left_semi").select("segment", *ACTION_COLUMNS)


def classify_actions(actions: DataFrame) -> DataFrame:
    """Add ``kind``: 'click', 'order', 'pay' or NULL."""
    return actions.withColumn("kind", action_kind())


def explode_categories(actions: DataFrame, distinct_items: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (action, category it names) with ``kind`` and ``category_id`` (text).

    A click names its click category; an order or payment each item of its
    list. Rows of no kind give nothing. With ``distinct_items`` a category
    repeated inside one list is named once.
    """
    cats = kind_categories(action_kind())
    if distinct_items:
        cats = F.array_distinct(cats)
    return actions.select(
        *keep,
        action_kind().alias("kind"),
        F.explode(cats).alias("category_id"),
    )


def category_counts(actions: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Click, order and pay counts per category (and per ``group_keys``).

    Map-side partial aggregation folds each task's rows before the shuffle,
    so a hot category costs one row per task, not one per action.
    """
    exploded = explode_categories(
        actions.select(*group_keys, "click_category_id", "order_category_ids", "pay_category_ids"),
        keep=group_keys,
    )
    return exploded.groupBy(*group_keys, "category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def category_order() -> list[Column]:
    """Ranking order of categories: clicks, orders, payments (descending), then id text."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def top_categories(actions: DataFrame, n: int = 10, group_keys: Sequence[str] = ()) -> DataFrame:
    """The n best categories by clicks, then orders, then payments, ties by id text."""
    counts = category_counts(actions, group_keys)
    out = top_n_per_group(counts, list(group_keys), category_order(), n)
    return out.select(*group_keys, "category_id", "click_count", "order_count", "pay_count")


def request_top_categories(cohort: DataFrame, segments: DataFrame, n: int = 10) -> DataFrame:
    """The n best categories of each request; categories are counted by segment before requests add them up."""
    counts = category_counts(cohort, ["segment"]).join(F.broadcast(segments.select("task_id", "segment")), "segment")
    sums = [F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")]
    return top_n_per_group(counts.groupBy("task_id", "category_id").agg(*sums), ["task_id"], category_order(), n)


def category_session_counts(actions: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Actions per (category, session) naming the category; a list names each id once."""
    exploded = explode_categories(
        actions.select(
            *group_keys, "session_id", "click_category_id", "order_category_ids", "pay_category_ids"
        ),
        distinct_items=True,
        keep=[*group_keys, "session_id"],
    )
    return exploded.groupBy(*group_keys, "category_id", "session_id").agg(F.count("*").alias("action_count"))


def top_category_sessions(
    actions: DataFrame,
    categories: DataFrame,
    n: int = 10,
    group_keys: Sequence[str] = (),
    segments: DataFrame | None = None,
) -> DataFrame:
    """The n sessions with most actions naming each of the given categories.

    ``categories`` is a bounded top-n list, broadcast into a semi join that
    keeps only rows of those categories before the (category, session)
    count; ties are broken by session_id. With ``segments`` (the group keys
    and a segment), actions carry a ``segment`` instead of the group keys and
    count in every group that wants it.
    """
    wanted = categories.select(*group_keys, "category_id").distinct()
    own = list(group_keys) if segments is None else ["segment"]
    if segments is not None:
        wanted = wanted.join(segments.select(*group_keys, "segment"), list(group_keys))
    named = wanted.select(*own, "category_id").distinct()
    exploded = explode_categories(
        actions.select(*own, "session_id", "click_category_id", "order_category_ids", "pay_category_ids"),
        distinct_items=True,
        keep=[*own, "session_id"],
    ).join(F.broadcast(named), [*own, "category_id"], "left_semi")
    counts = exploded.groupBy(*own, "category_id", "session_id").agg(F.count("*").alias("click_count"))
    order: list[Column] = [F.col("click_count").desc(), F.col("session_id").asc()]
    if segments is not None:
        counts = (
            _leading_sessions(counts, order, n)
            .join(F.broadcast(wanted), ["segment", "category_id"])
            .groupBy(*group_keys, "category_id", "session_id")
            .agg(F.sum("click_count").alias("click_count"))
        )
    return top_n_per_group(counts, [*group_keys, "category_id"], order, n).select(
        *group_keys, "category_id", "session_id", "click_count"
    )


def _leading_sessions(counts: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The counts per segment, category and session that can matter to the n best sessions of any union of segments.

    A session of one segment is among the best of a union only if it is
    among the n best of its segment. One that spans segments is added up
    later, so all its counts stay.
    """
    segments_of_session = F.count("*").over(Window.partitionBy("category_id", "session_id"))
    # A struct, so that a spanning session without an id has a group of its own too.
    spanning = counts.withColumn("_spanning", F.when(segments_of_session > 1, F.struct("session_id")))
    return top_n_per_group(spanning, ["segment", "category_id", "_spanning"], order, n).drop("_spanning")
