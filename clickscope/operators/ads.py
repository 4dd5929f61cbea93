"""Ad-click log operators: message decoding, click counters and the blacklist rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import utc_day_of_millis
from clickscope.functions.messages import decoded_fields, reject_reason

# Micro-batch length of the ad-click stream, in milliseconds.
BATCH_MILLIS = 2000
DEFAULT_THRESHOLD = 100
LOG_KEY = ["kafka_partition", "kafka_offset"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); repeated rows of a message are copies."""
    return log.dropDuplicates(LOG_KEY)


def decode_messages(log: DataFrame) -> DataFrame:
    """Log rows with ``reason`` (NULL when decodable) and the typed message fields."""
    return log.select(
        "kafka_partition",
        "kafka_offset",
        "arrival_time",
        "msg_value",
        reject_reason("msg_value").alias("reason"),
        *decoded_fields("msg_value"),
    )


def accepted_clicks(log: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clicks of decodable messages, one per message position (plus ``keep`` columns)."""
    msgs = distinct_messages(log) if dedupe else log
    d = decode_messages(msgs)
    return d.where(F.col("reason").isNull()).select(
        *keep,
        "kafka_partition",
        "kafka_offset",
        "arrival_time",
        "ts_ms",
        "event_time",
        "day",
        "area",
        "city",
        "user_id",
        "ad_id",
    )


def rejected_messages(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be decoded, with their text and reason."""
    msgs = distinct_messages(log) if dedupe else log
    d = decode_messages(msgs)
    return d.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "arrival_time", "msg_value", "reason"
    )


def arrival_millis(arrival: str = "arrival_time"):
    """Epoch milliseconds of the arrival instant."""
    return F.unix_millis(F.col(arrival))


def arrival_batch(arrival: str = "arrival_time"):
    """Number of the 2-second micro-batch an arrival time falls in."""
    return F.floor(arrival_millis(arrival) / BATCH_MILLIS).cast("bigint")


def delay_millis():
    """Arrival time minus click time, in milliseconds."""
    return arrival_millis() - F.col("ts_ms")


def arrival_day():
    """UTC date of the arrival instant, 'yyyy-MM-dd'."""
    return utc_day_of_millis(arrival_millis())


def daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user_id, ad_id)."""
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count("*").alias("click_count"))


def apply_ban_rule(
    clicks: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    prior_counts: DataFrame | None = None,
    prior_bans: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The blacklist rule over clicks that carry their micro-batch number ``batch``.

    Batches run in order. In each, clicks of users banned in an earlier
    batch are dropped, the rest add to their (day, user_id, ad_id) counter,
    and every user with a counter above ``threshold`` is banned for good.

    Because a user's clicks all count until the batch that bans them, the
    ban batch is the first batch in which one of the user's running counters
    exceeds the threshold -- a running sum per counter over batch numbers.
    Clicks are folded to (counter, batch) before that window, so a window
    partition holds at most one row per batch of a single counter.

    ``prior_counts`` (day, user_id, ad_id, click_count) and ``prior_bans``
    (user_id, ban_batch, ...) carry state from clicks already processed,
    whose arrival batches precede those in ``clicks`` or equal the
    earliest of them (a batch may arrive in two parts).

    Returns counters (changed counters with their new totals), bans
    (user_id, ban_batch, ban_day), dropped (clicks of banned users, per
    day, ad_id and user_id, with their count) and flagged, the per-batch
    counts joined to the bans that the other outputs share (worth caching
    when several outputs are written).
    """
    keys = ["day", "user_id", "ad_id"]
    c = clicks.select(*keys, "batch")
    pre_dropped = None
    earlier = None
    if prior_bans is not None:
        # A user banned earlier loses clicks of later arrival batches only:
        # clicks of the ban batch itself still count, even when they reach
        # this call separately from the rest of that batch.
        earlier = prior_bans.groupBy("user_id").agg(F.min("ban_batch").alias("_prior_ban"))
        c = c.join(earlier, "user_id", "left")
        late = F.col("batch") > F.col("_prior_ban")
        pre_dropped = c.where(late).drop("_prior_ban")
        c = c.where(F.col("_prior_ban").isNull() | ~late).drop("_prior_ban")
    per = c.groupBy(*keys, "batch").agg(F.count("*").alias("n"))
    if prior_counts is not None:
        base = prior_counts.select(*keys, F.col("click_count").alias("base"))
        per = per.join(base, keys, "left")
    else:
        per = per.withColumn("base", F.lit(None).cast("bigint"))
    w = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per.withColumn("running", F.coalesce(F.col("base"), F.lit(0)) + F.sum("n").over(w))
    crossed = running.where(F.col("running") > threshold).groupBy(*keys).agg(F.min("batch").alias("first_batch"))
    bans = crossed.groupBy("user_id").agg(F.min(F.struct("first_batch", "day")).alias("b")).select(
        "user_id", F.col("b.first_batch").alias("ban_batch"), F.col("b.day").alias("ban_day")
    )
    if earlier is not None:
        bans = bans.join(earlier, "user_id", "left_anti")
    flagged = per.join(bans.select("user_id", "ban_batch"), "user_id", "left")
    accepted = flagged.where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
    counters = accepted.groupBy(*keys).agg(
        (F.max(F.coalesce(F.col("base"), F.lit(0))) + F.sum("n")).cast("bigint").alias("click_count")
    )
    dropped = flagged.where(F.col("batch") > F.col("ban_batch")).select(*keys, "n")
    if pre_dropped is not None:
        dropped = dropped.unionByName(pre_dropped.groupBy(*keys).agg(F.count("*").alias("n")))
    return {"counters": counters, "bans": bans, "dropped": dropped, "flagged": flagged}
