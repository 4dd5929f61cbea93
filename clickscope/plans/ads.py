"""Batch jobs over the ad-click message log.

Every job reads the whole log. A message is one (kafka_partition,
kafka_offset); repeated rows of a position are copies and count once,
while equal text at different positions counts each time. Messages that
cannot be decoded are quarantined by :func:`ad_message_rejects` and
ignored elsewhere.

The blacklist jobs replay the streaming ban rule over the whole log at
once: micro-batch ``b`` holds the messages that arrived in
[2b, 2b + 2) seconds since the epoch, so the batch number is a column and
the rule becomes a running sum per counter (see
:func:`clickscope.operators.ads.apply_ban_rule`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.messages import click_label, encode_ad_click
from clickscope.operators import ads as ad
from clickscope.operators.ranking import top_n_with_ties
from clickscope.sources.tables import scan_ad_log, scan_table

# Relative rank error of the delay quantiles is 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 10_000


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.accepted_clicks(scan_ad_log(spark, data_dir))


def ad_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per undecodable message position with its text and the reason."""
    return ad.rejected_messages(scan_ad_log(spark, data_dir))


def ad_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of every decodable message position (the batch form of the ingest stream)."""
    return _clicks(spark, data_dir)


def duplicate_ad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts sent at two or more positions, with the spread of their arrival."""
    return (
        ad.accepted_clicks(scan_ad_log(spark, data_dir), keep=("msg_value",))
        .groupBy("msg_value")
        .agg(
            F.count("*").alias("copies"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def area_city_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per (day, area, city, ad_id) as written in the message, with its label."""
    return (
        _clicks(spark, data_dir)
        .groupBy("day", "area", "city", "ad_id")
        .agg(F.count("*").alias("click_count"))
        .select("day", "area", "city", "ad_id", click_label().alias("label"), "click_count")
    )


def top_ads_per_area_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Ads ranked at most ``n`` by clicks within each (day, area); ties kept."""
    counts = _clicks(spark, data_dir).groupBy("day", "area", "ad_id").agg(F.count("*").alias("click_count"))
    return top_n_with_ties(counts, ["day", "area"], [F.col("click_count").desc()], n, rank_col="rank").select(
        "day", "area", "ad_id", "click_count", F.col("rank").cast("int").alias("rank")
    )


def daily_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per (day, user_id, ad_id), day being the click's UTC date; no blacklist."""
    return ad.daily_counts(_clicks(spark, data_dir))


def flag_users(spark: SparkSession, data_dir: str, threshold: int = ad.DEFAULT_THRESHOLD) -> DataFrame:
    """Users with a daily per-ad counter above ``threshold``, their largest counter and first such day."""
    counts = ad.daily_counts(_clicks(spark, data_dir))
    over = F.col("click_count") > threshold
    return (
        counts.groupBy("user_id")
        .agg(
            F.max("click_count").alias("max_click_count"),
            F.min(F.when(over, F.col("day"))).alias("first_day"),
        )
        .where(F.col("first_day").isNotNull())
    )


def late_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click day: clicks, those arriving on a later UTC date, and the largest delay in ms."""
    return (
        _clicks(spark, data_dir)
        .groupBy("day")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(ad.arrival_day() > F.col("day")).alias("late_clicks"),
            F.max(ad.delay_millis()).alias("max_delay_ms"),
        )
    )


def approx_ad_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click day, the approximate median and 99th percentile of arrival delay in ms.

    A mergeable quantile sketch per day: each task summarises its rows and
    only the sketches are shuffled, so a day holding a large share of the
    log costs no more than any other.
    """
    q = F.percentile_approx(ad.delay_millis(), [0.5, 0.99], DELAY_ACCURACY)
    return (
        _clicks(spark, data_dir)
        .groupBy("day")
        .agg(q.alias("q"))
        .select(
            "day",
            F.col("q")[0].cast("bigint").alias("p50_delay_ms"),
            F.col("q")[1].cast("bigint").alias("p99_delay_ms"),
        )
    )


def ad_hourly_area_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks and distinct clicking users per (message area, UTC hour of click time)."""
    hour = F.timestamp_millis(F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000)
    return (
        _clicks(spark, data_dir)
        .groupBy("area", hour.alias("hour"))
        .agg(F.count("*").alias("clicks"), F.count_distinct("user_id").alias("users"))
    )


def ad_city_area_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose message area differs from the catalogue area of the city of the same name."""
    cities = scan_table(spark, data_dir, "city_info").select(
        F.col("city_name").alias("city"), F.col("area").alias("catalog_area")
    )
    return (
        _clicks(spark, data_dir)
        .select("city", F.col("area").alias("message_area"))
        .join(cities, "city", "inner")
        .where(F.col("catalog_area").isNull() | (F.col("catalog_area") != F.col("message_area")))
        .groupBy("city", "message_area", "catalog_area")
        .agg(F.count("*").alias("clicks"))
    )


def ban_rule_result(spark: SparkSession, data_dir: str, threshold: int = ad.DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """The streaming ban rule replayed over the whole log in one pass."""
    clicks = _clicks(spark, data_dir).withColumn("batch", ad.arrival_batch())
    return ad.apply_ban_rule(clicks, threshold)


def blacklisted_users(spark: SparkSession, data_dir: str, threshold: int = ad.DEFAULT_THRESHOLD) -> DataFrame:
    """Every user the ban rule bans, with the micro-batch and counter day that banned them."""
    return ban_rule_result(spark, data_dir, threshold)["bans"]


def ad_blacklist_counters(spark: SparkSession, data_dir: str, threshold: int = ad.DEFAULT_THRESHOLD) -> DataFrame:
    """Final counters of the blacklist job, replayed in one pass: clicks of banned users stop counting."""
    return ban_rule_result(spark, data_dir, threshold)["counters"]


def dropped_banned_clicks(spark: SparkSession, data_dir: str, threshold: int = ad.DEFAULT_THRESHOLD) -> DataFrame:
    """Per (day, ad_id), clicks dropped because their user was banned in an earlier batch."""
    dropped = ban_rule_result(spark, data_dir, threshold)["dropped"]
    return dropped.groupBy("day", "ad_id").agg(
        F.sum("n").cast("bigint").alias("dropped"), F.count_distinct("user_id").alias("users")
    )


def publish_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks re-encoded as message text, keyed by their source position.

    :func:`clickscope.sources.messages.publish_messages` sends the ``msg_value``
    column of this frame to a topic.
    """
    return _clicks(spark, data_dir).select("kafka_partition", "kafka_offset", encode_ad_click().alias("msg_value"))


# Reference SQL (DuckDB) for the jobs above, over views named as the tables.

ACCEPTED_CLICKS_SQL = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS k FROM ads_log) WHERE k = 1),
f AS (SELECT *, string_split(msg_value, ',') AS p FROM m)
SELECT kafka_partition, kafka_offset, arrival_time, msg_value,
       CAST(p[1] AS BIGINT) AS ts_ms,
       strftime(epoch_ms(CAST(p[1] AS BIGINT)), '%Y-%m-%d') AS day,
       p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ad_id,
       floor(epoch_ms(arrival_time) / 2000)::BIGINT AS batch,
       epoch_ms(arrival_time) - CAST(p[1] AS BIGINT) AS delay_ms
FROM f WHERE msg_value IS NOT NULL AND len(p) >= 5 AND regexp_full_match(p[1], '[+-]?[0-9]+')
"""

AD_MESSAGE_REJECTS_SQL = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS k FROM ads_log) WHERE k = 1)
SELECT kafka_partition, kafka_offset, arrival_time, msg_value,
       CASE WHEN msg_value IS NULL OR len(string_split(msg_value, ',')) < 5 THEN 'too_few_fields'
            ELSE 'bad_timestamp' END AS reason
FROM m
WHERE msg_value IS NULL OR len(string_split(msg_value, ',')) < 5
   OR NOT regexp_full_match(string_split(msg_value, ',')[1], '[+-]?[0-9]+')
"""

DUPLICATE_AD_MESSAGES_SQL = f"""
SELECT msg_value, count(*) AS copies, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY msg_value HAVING count(*) >= 2
"""

AREA_CITY_AD_DAILY_COUNTS_SQL = f"""
SELECT day, area, city, ad_id, day || ':' || area || ':' || city || ':' || ad_id AS label, count(*) AS click_count
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL
"""

TOP_ADS_PER_AREA_DAILY_SQL = f"""
SELECT day, area, ad_id, click_count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY day, area ORDER BY click_count DESC) AS rk FROM (
    SELECT day, area, ad_id, count(*) AS click_count FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL))
WHERE rk <= 3
"""

DAILY_AD_COUNTS_SQL = f"""
SELECT day, user_id, ad_id, count(*) AS click_count FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL
"""

FLAG_USERS_SQL = f"""
SELECT user_id, max(click_count) AS max_click_count, min(day) FILTER (WHERE click_count > 100) AS first_day
FROM ({DAILY_AD_COUNTS_SQL}) GROUP BY user_id HAVING max(click_count) > 100
"""

LATE_AD_CLICKS_SQL = f"""
SELECT day, count(*) AS clicks,
       count(*) FILTER (WHERE strftime(arrival_time, '%Y-%m-%d') > day) AS late_clicks,
       max(delay_ms) AS max_delay_ms
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY day
"""

AD_HOURLY_AREA_CLICKS_SQL = f"""
SELECT area, epoch_ms(floor(ts_ms / 3600000)::BIGINT * 3600000) AS hour, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL
"""

AD_CITY_AREA_MISMATCH_SQL = f"""
SELECT a.city, a.area AS message_area, c.area AS catalog_area, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}) a JOIN city_info c ON a.city = c.city_name
WHERE c.area IS NULL OR c.area <> a.area GROUP BY ALL
"""

# A user's ban batch is the first batch in which one of their running
# counters passes the threshold; clicks after it are dropped.
_BAN_SQL = f"""
per AS (SELECT day, user_id, ad_id, batch, count(*) AS n FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch) AS running FROM per),
bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running > 100 GROUP BY user_id)
"""

BLACKLISTED_USERS_SQL = f"""
WITH {_BAN_SQL}
SELECT b.user_id, b.ban_batch, min(r.day) AS ban_day
FROM bans b JOIN run r ON r.user_id = b.user_id AND r.batch = b.ban_batch AND r.running > 100
GROUP BY b.user_id, b.ban_batch
"""

AD_BLACKLIST_COUNTERS_SQL = f"""
WITH {_BAN_SQL}
SELECT p.day, p.user_id, p.ad_id, sum(p.n)::BIGINT AS click_count
FROM per p LEFT JOIN bans b ON p.user_id = b.user_id
WHERE b.ban_batch IS NULL OR p.batch <= b.ban_batch GROUP BY ALL
"""

DROPPED_BANNED_CLICKS_SQL = f"""
WITH {_BAN_SQL}
SELECT p.day, p.ad_id, sum(p.n)::BIGINT AS dropped, count(DISTINCT p.user_id) AS users
FROM per p JOIN bans b ON p.user_id = b.user_id WHERE p.batch > b.ban_batch GROUP BY ALL
"""

PUBLISH_AD_CLICKS_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(ts_ms AS VARCHAR) || ',' || area || ',' || city || ',' || user_id || ',' || ad_id AS msg_value
FROM ({ACCEPTED_CLICKS_SQL})
"""
