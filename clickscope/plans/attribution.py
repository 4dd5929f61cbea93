"""What ads lead to: click-through rates and the payments that follow a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import action_kind, text_seconds
from clickscope.operators import ads as ad
from clickscope.operators.asof import latest_before
from clickscope.plans.ads import ACCEPTED_CLICKS_SQL
from clickscope.plans.sqlparts import KIND_SQL
from clickscope.sources.tables import Tables, scan_ad_log

LOOKBACK_HOURS = 24


def credited_payments(actions: DataFrame, clicks: DataFrame, lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Every payment with the ad its user clicked last within the lookback: user_id, day, at_ms, found (at_ms, ad_id)."""
    payments = actions.where(action_kind() == "pay").select(
        F.col("user_id").cast("string").alias("user_id"),
        F.substring("action_time", 1, 10).alias("day"),
        (text_seconds("action_time") * 1000).alias("at_ms"),
    )
    earlier = clicks.select("user_id", F.col("ts_ms").alias("at_ms"), "ad_id")
    return latest_before(payments, earlier, ["user_id"], ["ad_id"], int(lookback_hours * 3_600_000) - 1)


def ad_payment_attribution(spark: SparkSession, data_dir: str, lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Payments per day and the ad clicked last before them (NULL without one), with their users and mean delay."""
    clicks = ad.accepted_clicks(scan_ad_log(spark, data_dir))
    credited = credited_payments(Tables(spark, data_dir).user_visit_action, clicks, lookback_hours)
    return (
        credited.groupBy("day", F.col("found.ad_id").alias("ad_id"))
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("user_id").alias("users"),
            (F.sum(F.col("at_ms") - F.col("found.at_ms")) / F.count("found") / 1000).alias("avg_delay_seconds"),
        )
    )


AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH pay AS (SELECT row_number() OVER () AS i, CAST(user_id AS VARCHAR) AS user_id, substr(action_time, 1, 10) AS day,
                    epoch_ms(CAST(action_time AS TIMESTAMP)) AS at_ms
             FROM user_visit_action WHERE {KIND_SQL} = 'pay'),
m AS (SELECT p.*, c.ad_id, c.ts_ms, row_number() OVER (PARTITION BY i ORDER BY c.ts_ms DESC, c.ad_id) AS k
      FROM pay p LEFT JOIN ({ACCEPTED_CLICKS_SQL}) c
        ON c.user_id = p.user_id AND c.ts_ms <= p.at_ms AND p.at_ms - c.ts_ms < 86400000)
SELECT day, ad_id, count(*) AS payments, count(DISTINCT user_id) AS users,
       sum(at_ms - ts_ms) / count(ts_ms) / 1000 AS avg_delay_seconds
FROM m WHERE k = 1 GROUP BY day, ad_id
"""


def ad_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times an ad was shown and clicked per day, area (as each log writes it) and ad, and their ratio."""
    keys = ["day", "area", "ad_id"]
    clicks = ad.accepted_clicks(scan_ad_log(spark, data_dir)).groupBy(*keys).agg(F.count("*").alias("clicks"))
    views = Tables(spark, data_dir).ad_impressions.select("view_id", "shown_at", "area", "ad_ids").dropDuplicates(["view_id"])
    shown = (
        views.select(F.col("shown_at").cast("date").cast("string").alias("day"), "area", F.explode("ad_ids").alias("ad_id"))
        .where("ad_id IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("impressions"))
        .withColumn("ad_id", F.col("ad_id").cast("string"))
    )
    # Grouping takes a NULL area as a value like any other, which a join would not.
    both = shown.unionByName(clicks, allowMissingColumns=True).groupBy(*keys)
    counted = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("impressions", "clicks")))
    return counted.withColumn("ctr", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")))


AD_CTR_DAILY_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id) AS k FROM ad_impressions) WHERE k = 1),
s AS (SELECT strftime(shown_at, '%Y-%m-%d') AS day, area, unnest(ad_ids) AS ad_id FROM v),
b AS (SELECT day, area, CAST(ad_id AS VARCHAR) AS ad_id, 1 AS shown FROM s WHERE ad_id IS NOT NULL
      UNION ALL SELECT day, area, ad_id, 0 AS shown FROM ({ACCEPTED_CLICKS_SQL}))
SELECT day, area, ad_id, count(*) FILTER (WHERE shown = 1) AS impressions, count(*) FILTER (WHERE shown = 0) AS clicks,
       CASE WHEN count(*) FILTER (WHERE shown = 1) > 0
            THEN count(*) FILTER (WHERE shown = 0) / count(*) FILTER (WHERE shown = 1) END AS ctr
FROM b GROUP BY day, area, ad_id
"""
