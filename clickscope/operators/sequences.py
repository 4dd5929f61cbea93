"""Operators over the time order of each session's actions.

Actions are ordered by ``action_time`` text, ties by ``page_id``. Rows
sharing both are indistinguishable in that order, so they are folded into
one *step* ``(session, action_time, page_id, copies)`` by a map-side
partial aggregation first. Neighbours are then found with a window per
``(session, day)`` and the day boundaries are stitched with a second,
much smaller window over per-day first/last steps. A crawler session
holding a large share of all rows is thereby spread over as many tasks as
it has days, and each window partition is bounded by the distinct
(second, page) pairs of one day rather than by the session's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import text_seconds


def session_steps(actions: DataFrame, keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Fold actions into ordered steps: keys, action_time, page_id, copies."""
    return actions.groupBy(*keys, "action_time", "page_id").agg(F.count("*").alias("copies"))


def _stand_in(c: str) -> Column:
    """A never-NULL text standing for a grouping value, NULL included, one to one."""
    return F.coalesce(F.concat(F.lit("V"), F.col(c).cast("string")), F.lit("N"))


def _next_steps(steps: DataFrame, keys: Sequence[str], folded: bool = False) -> DataFrame:
    """For each step, the next distinct step of its session (NULL for the last).

    Adds next_time and next_page. Ordering is (action_time, page_id).
    ``session_id`` and the day are never NULL; any other grouping key may be,
    so it is carried as a never-NULL stand-in. The window and the day
    stitching then partition on the same plain columns, and the join that
    attaches each day's last step to the session's next day reuses the
    window's partitioning instead of shuffling the steps again.

    Steps that are ``folded`` already are dealt once, for the window and the
    days' first steps alike. Otherwise those first steps are found in the
    actions themselves, before they are dealt.
    """
    others = [k for k in keys if k != "session_id"]
    stand_ins = {k: f"_g{i}" for i, k in enumerate(others)}
    part = [*stand_ins.values(), "session_id", "_day"]
    # Explicit, so both branches below carry the same filter the join would
    # otherwise infer for one of them, and share one shuffle of the steps.
    s = steps.where(F.col("session_id").isNotNull()).withColumn("_day", F.substring("action_time", 1, 10))
    if stand_ins:
        s = s.withColumns({v: _stand_in(k) for k, v in stand_ins.items()})
    first = ["action_time", "page_id"]
    if folded:
        # With the same columns in both branches, they share the shuffle.
        s, first = s.repartition(*part), [*first, "copies"]
    w = Window.partitionBy(*part).orderBy("action_time", "page_id")
    within = s.select(
        "*",
        F.lead("action_time").over(w).alias("next_time"),
        F.lead("page_id").over(w).alias("next_page"),
    )
    # First step of each (session, day), lined up with the session's previous active day.
    firsts = s.groupBy(*part, *(others if folded else ())).agg(F.min(F.struct(*first)).alias("_first"))
    wd = Window.partitionBy(*part[:-1]).orderBy("_day")
    following = firsts.select(*part, F.lead("_first").over(wd).alias("_next_first"))
    stitched = within.join(following, part, "left").select(
        *keys,
        "action_time",
        "page_id",
        "copies",
        F.coalesce(F.col("next_time"), F.col("_next_first.action_time")).alias("next_time"),
        F.coalesce(F.col("next_page"), F.col("_next_first.page_id")).alias("next_page"),
    )
    return stitched


def neighbor_pairs(actions: DataFrame, keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Page moves between neighbouring actions: keys, from_page, to_page, moves.

    Copies of one step give copies-1 reload moves (p -> p); each step with
    a successor gives one move to the successor's page.
    """
    return pairs_from_steps(session_steps(actions, keys), keys, folded=False)


def pairs_from_steps(steps: DataFrame, keys: Sequence[str] = ("session_id",), folded: bool = True) -> DataFrame:
    """Page moves of steps (keys, action_time, page_id, copies), ``folded`` already unless this plan still does it.

    Each step yields at most two move rows from one pass: its reloads and
    its move to the next step. (Two filtered branches of the ordered steps
    would each recompute the ordering.)
    """
    nxt = _next_steps(steps, keys, folded)
    move = "struct<from_page:bigint,to_page:bigint,moves:bigint>"
    reload = F.when(
        F.col("copies") > 1,
        F.struct(
            F.col("page_id").alias("from_page"),
            F.col("page_id").alias("to_page"),
            (F.col("copies") - 1).alias("moves"),
        ),
    ).cast(move)
    forward = F.when(
        F.col("next_page").isNotNull(),
        F.struct(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"), F.lit(1).alias("moves")),
    ).cast(move)
    both = F.filter(F.array(reload, forward), lambda m: m.isNotNull())
    return nxt.select(*keys, F.explode(both).alias("m")).select(*keys, "m.from_page", "m.to_page", "m.moves")


def transition_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Moves per (from_page, to_page) summed over sessions (and per ``keys``)."""
    pairs = neighbor_pairs(actions, [*keys, "session_id"])
    return pairs.groupBy(*keys, "from_page", "to_page").agg(F.sum("moves").alias("transitions"))


def dwell_steps(actions: DataFrame) -> DataFrame:
    """Per page: count, total and maximum of whole seconds spent before the next action.

    Returns page_id, actions, dwell_sum, dwell_max for actions that have a
    next action in their session; copies of a step wait 0 seconds for each
    other.
    """
    nxt = _next_steps(session_steps(actions), ["session_id"])
    dwell = text_seconds("next_time") - text_seconds("action_time")
    has_next = F.col("next_time").isNotNull()
    per_step = nxt.select(
        "page_id",
        (F.col("copies") - 1 + F.when(has_next, 1).otherwise(0)).alias("n"),
        F.when(has_next, dwell).alias("dwell"),
        F.when(F.col("copies") > 1, F.lit(0)).alias("zero"),
    )
    return (
        per_step.where(F.col("n") > 0)
        .groupBy("page_id")
        .agg(
            F.sum("n").alias("actions"),
            F.sum(F.coalesce(F.col("dwell"), F.lit(0))).alias("dwell_sum"),
            F.greatest(F.max("dwell"), F.max("zero")).alias("dwell_max"),
        )
    )


def session_exits(actions: DataFrame) -> DataFrame:
    """Per page, the number of sessions whose last action (by time, then page) is on it."""
    last = actions.groupBy("session_id").agg(F.max(F.struct("action_time", "page_id")).alias("last"))
    return last.groupBy(F.col("last.page_id").alias("page_id")).agg(F.count("*").alias("exits"))
