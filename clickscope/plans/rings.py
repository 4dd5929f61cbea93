"""Rings of users who keep clicking the same ads on the same days, each below the ban threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import ads as ad
from clickscope.plans.ads import daily_ad_counts
from clickscope.plans.graphs import connected_components
from clickscope.sources import work

LEAST_CLICKS = 5
LEAST_AD_DAYS = 3
LEAST_USERS = 3


def dense_links(links: DataFrame, left: str, right: str, least_left: int, least_right: int) -> DataFrame:
    """What remains of ``links`` when ends with too few links are removed again and again.

    Each ``left`` value keeps at least ``least_left`` links and each
    ``right`` value at least ``least_right``. Every round is saved as a table.
    """
    rounds = work.Rounds(links.sparkSession, "links")
    links = rounds.save(links)
    size = links.count()
    while size:
        for end, least in ((left, least_left), (right, least_right)):
            enough = links.groupBy(end).agg(F.count("*").alias("_n")).where(F.col("_n") >= least).select(end)
            links = links.join(enough, end, "left_semi")
        links = rounds.save(links)
        before, size = size, links.count()
        if size == before:
            break
    return links


def click_rings(
    counts: DataFrame, threshold: int = ad.DEFAULT_THRESHOLD, clicks: int = LEAST_CLICKS, ad_days: int = LEAST_AD_DAYS, users: int = LEAST_USERS
) -> DataFrame:
    """Users of ``counts`` (day, user_id, ad_id, click_count) that form rings: user_id, ring_id, ring_users, ad_days, clicks.

    A user and an ad on a day are linked by at least ``clicks`` clicks. Users
    with a counter above ``threshold`` are left to the ban rule.
    """
    flagged = counts.where(F.col("click_count") > threshold).select("user_id").distinct()
    # A link's ends are told apart by their first letter, so that both are nodes of one graph.
    linked = counts.where(F.col("click_count") >= clicks).join(flagged, "user_id", "left_anti").select(
        "user_id", F.concat(F.lit("a"), "day", F.lit(":"), "ad_id").alias("ad_day"), "click_count"
    )
    rest = dense_links(linked, "user_id", "ad_day", ad_days, users)
    parts = connected_components(rest.select(F.concat(F.lit("u"), "user_id").alias("p"), F.col("ad_day").alias("q")))
    members = parts.where(F.col("node").startswith("u")).select(F.expr("substring(node, 2)").alias("user_id"), "component")
    rings = members.groupBy("component").agg(F.min("user_id").alias("ring_id"), F.count("*").alias("ring_users"))
    own = rest.groupBy("user_id").agg(F.count("*").alias("ad_days"), F.sum("click_count").alias("clicks"))
    return own.join(members, "user_id").join(rings, "component").select("user_id", "ring_id", "ring_users", "ad_days", "clicks")


def ad_click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings among all users who click ads."""
    return click_rings(daily_ad_counts(spark, data_dir))
