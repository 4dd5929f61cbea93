"""Page-flow operators: conversion along a target flow and ordered-funnel completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import funnel_steps, split_ids
from clickscope.sources import work
from clickscope.operators.joins import null_safe_join
from clickscope.operators.sequences import pairs_from_steps, session_steps

DEFAULT_FLOW = "1,2,3,4,5,6,7"


def flow_pages(flow: Column | str) -> Column:
    """Page ids of a comma-separated flow, as untrimmed text items."""
    return split_ids(flow)


def flow_steps(spark: SparkSession, flow: str = DEFAULT_FLOW) -> DataFrame:
    """Steps (step, from_page, to_page, page_flow) of one flow text."""
    return spark.range(1).select(F.explode(funnel_steps(flow_pages(F.lit(flow)))).alias("s")).select("s.*")


def request_flow_steps(requests: DataFrame, pages_col: str = "pages") -> DataFrame:
    """Steps of each request's flow: task_id plus the columns of :func:`flow_steps`."""
    return requests.select("task_id", F.explode(funnel_steps(pages_col)).alias("s")).select("task_id", "s.*")


def page_conversion(
    actions: DataFrame,
    steps: DataFrame,
    group_keys: Sequence[str] = (),
    step_keys: Sequence[str] | None = None,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Step-to-step conversion along a flow.

    Keeps actions of any kind on a page of the flow (compared as text with
    the decimal page id), pairs neighbours of each session in time order --
    so pages off the flow never break a pair -- and divides the moves of
    each step a->b by the kept rows on page a. Returns group_keys, step,
    page_flow, transitions, views and the ratio as a double; a step that
    never occurs has no row.

    ``group_keys`` split the computation (e.g. per request or per
    profession); ``step_keys`` (default: the group keys) are the ones the
    steps table carries, so one flow can serve every group. Flow lists are
    parameters of bounded size and are broadcast.

    With ``segments`` (the group keys and a segment), actions carry a
    ``segment`` instead of the group keys and count in every group that wants
    it: they are folded once for all groups.
    """
    gk = list(group_keys)
    sk = gk if step_keys is None else list(step_keys)
    # A flow that repeats a step (1,2,1,2) reports it once.
    steps = steps.groupBy(*sk, "from_page", "to_page").agg(
        F.min("step").alias("step"), F.min("page_flow").alias("page_flow")
    )
    pages = steps.select(*sk, F.explode(F.array("from_page", "to_page")).alias("page_text")).distinct()
    page_text = F.col("page_id").cast("string")
    own = sk if segments is None else []
    kept = actions.withColumn("page_text", page_text).join(
        F.broadcast(pages.select(*own, "page_text").distinct()), [*own, "page_text"], "left_semi"
    ).drop("page_text")
    # Saved once, so that the log is read once: views and moves both come from the folded steps.
    keys = [*gk, "session_id"]
    folded = work.Rounds(actions.sparkSession, "flow-steps").save(
        session_steps(kept, keys if segments is None else ["segment", "session_id"])
    )
    if segments is not None:
        # Equal steps of two segments stay apart: the move from one to the other is their reload.
        wanted = F.broadcast(segments.select(*gk, "segment").join(pages, sk))
        folded = folded.withColumn("page_text", page_text).join(wanted, ["segment", "page_text"]).drop("segment", "page_text")
    views = folded.groupBy(*gk, F.col("page_id").cast("string").alias("from_page")).agg(
        F.sum("copies").alias("views")
    )
    moves = (
        pairs_from_steps(folded, keys)
        .groupBy(
            *gk, F.col("from_page").cast("string").alias("from_page"), F.col("to_page").cast("string").alias("to_page")
        )
        .agg(F.sum("moves").alias("transitions"))
    )
    stepped = moves.join(F.broadcast(steps), [*sk, "from_page", "to_page"], "inner")
    joined = null_safe_join(stepped, views, [*gk, "from_page"])
    return joined.select(
        *gk,
        "step",
        "page_flow",
        "transitions",
        "views",
        (F.col("transitions") / F.col("views")).alias("ratio"),
    )


def funnel_completion(actions: DataFrame, pages: Sequence[int]) -> DataFrame:
    """Sessions reaching each step of an ordered funnel, other pages allowed between.

    A session reaches step j when its time-ordered pages contain p1..pj as a
    subsequence. Matching is greedy: the position of step j is the earliest
    row on pj strictly after the position of step j-1, found by one join of
    per-session state with that page's steps. A position is (action_time,
    page_id, copy index), so a funnel that repeats a page can match the next
    copy of the same step. Returns step, page_id, sessions for every step.

    The funnel pages' steps are saved once as a table partitioned by page,
    and so are each step's per-session positions: step j reads one page
    partition and the positions of step j-1, and all steps are counted
    together at the end.
    """
    pages = [int(p) for p in pages]
    spark = actions.sparkSession
    reached = work.Rounds(spark, "funnel")
    steps = session_steps(actions.where(F.col("page_id").isin(sorted(set(pages)))))
    steps = save_partitioned(steps, work.new_work_dir(spark, "funnel-steps"), "page_id")
    prev = None
    for p in pages:
        cand = steps.where(F.col("page_id") == p)
        if prev is None:
            cur = cand.groupBy("session_id").agg(
                F.min(F.struct("action_time", "page_id", F.lit(0).alias("idx"))).alias("pos")
            )
        else:
            joined = cand.join(prev, "session_id", "inner")
            later = F.struct(F.col("action_time"), F.col("page_id")) > F.struct(
                F.col("pos.action_time"), F.col("pos.page_id")
            )
            same = (F.col("action_time") == F.col("pos.action_time")) & (F.col("page_id") == F.col("pos.page_id"))
            idx = F.when(later, F.lit(0)).when(same & (F.col("copies") > F.col("pos.idx") + 1), F.col("pos.idx") + 1)
            cur = (
                joined.where(idx.isNotNull())
                .groupBy("session_id")
                .agg(F.min(F.struct("action_time", "page_id", idx.alias("idx"))).alias("pos"))
            )
        prev = reached.save(cur)
    all_steps = spark.createDataFrame([(j, p) for j, p in enumerate(pages, start=1)], "step int, page_id bigint")
    counts = spark.read.parquet(reached.root).groupBy((F.col("round") + 1).alias("step")).agg(F.count("*").alias("sessions"))
    return all_steps.join(counts, "step", "left").select(
        F.col("step").cast("int"), "page_id", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")
    )


def save_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` and read it back, so filters on it skip partitions."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.parquet(path)
