import os

import pytest

from clickscope.operators.ads import accepted_clicks, rejected_messages
from clickscope.plans import ads as A
from tests.oracle import assert_same, duck

CASES = [
    (A.ad_message_rejects, A.AD_MESSAGE_REJECTS_SQL),
    (A.duplicate_ad_messages, A.DUPLICATE_AD_MESSAGES_SQL),
    (A.area_city_ad_daily_counts, A.AREA_CITY_AD_DAILY_COUNTS_SQL),
    (A.top_ads_per_area_daily, A.TOP_ADS_PER_AREA_DAILY_SQL),
    (A.daily_ad_counts, A.DAILY_AD_COUNTS_SQL),
    (A.flag_users, A.FLAG_USERS_SQL),
    (A.late_ad_clicks, A.LATE_AD_CLICKS_SQL),
    (A.ad_hourly_area_clicks, A.AD_HOURLY_AREA_CLICKS_SQL),
    (A.ad_city_area_mismatch, A.AD_CITY_AREA_MISMATCH_SQL),
    (A.blacklisted_users, A.BLACKLISTED_USERS_SQL),
    (A.ad_blacklist_counters, A.AD_BLACKLIST_COUNTERS_SQL),
    (A.dropped_banned_clicks, A.DROPPED_BANNED_CLICKS_SQL),
    (A.publish_ad_clicks, A.PUBLISH_AD_CLICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ad_job_matches_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_accepted_and_rejected_partition_the_log(spark, odd):
    accepted = A.ad_click_messages(spark, odd).count()
    rejected = A.ad_message_rejects(spark, odd).count()
    positions = duck(odd, "SELECT count(DISTINCT (kafka_partition, kafka_offset)) AS n FROM ads_log")["n"][0]
    assert accepted + rejected == positions
    assert rejected > 0


def test_dropped_plus_counters_equal_daily_counts(spark, sf001):
    dropped = {(r.day, r.ad_id): r.dropped for r in A.dropped_banned_clicks(spark, sf001).collect()}
    kept = {}
    for r in A.ad_blacklist_counters(spark, sf001).collect():
        kept[(r.day, r.ad_id)] = kept.get((r.day, r.ad_id), 0) + r.click_count
    total = {}
    for r in A.daily_ad_counts(spark, sf001).collect():
        total[(r.day, r.ad_id)] = total.get((r.day, r.ad_id), 0) + r.click_count
    assert dropped, "the data should make the ban rule drop clicks"
    for k, v in total.items():
        assert kept.get(k, 0) + dropped.get(k, 0) == v, k


def test_delay_quantiles_within_rank_error(spark, sf001):
    got = {r.day: (r.p50_delay_ms, r.p99_delay_ms) for r in A.approx_ad_delay_quantiles(spark, sf001).collect()}
    want = duck(sf001, f"SELECT day, list(delay_ms) AS d FROM ({A.ACCEPTED_CLICKS_SQL}) GROUP BY day")
    assert len(got) == len(want)
    for day, delays in zip(want["day"], want["d"]):
        delays = sorted(int(x) for x in delays)
        n = len(delays)
        for q, v in zip((0.5, 0.99), got[day]):
            smaller = sum(1 for x in delays if x < v)
            at_most = sum(1 for x in delays if x <= v)
            assert smaller <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (day, q, v)


def test_published_text_parses_to_the_same_fields(spark, odd):
    from pyspark.sql import functions as F

    from clickscope.functions.messages import decoded_fields, reject_reason

    pub = A.publish_ad_clicks(spark, odd)
    again = pub.select("kafka_partition", "kafka_offset", reject_reason("msg_value").alias("reason"), *decoded_fields("msg_value"))
    orig = A.ad_click_messages(spark, odd).select("kafka_partition", "kafka_offset", "ts_ms", "area", "city", "user_id", "ad_id")
    assert again.where(F.col("reason").isNotNull()).count() == 0
    cols = ["kafka_partition", "kafka_offset", "ts_ms", "area", "city", "user_id", "ad_id"]
    assert again.select(*cols).exceptAll(orig).count() == 0
    assert orig.exceptAll(again.select(*cols)).count() == 0


def test_a_time_beyond_every_calendar_is_quarantined(spark):
    messages = ["-9223372036854775808,a,b,c,d", "9223372036854775807,a,b,c,d", "9223372036854775808,a,b,c,d", "1,a,b,c,d"]
    log = spark.createDataFrame([(0, i, None, m) for i, m in enumerate(messages)], "kafka_partition int, kafka_offset long, arrival_time timestamp, msg_value string")
    assert {r.kafka_offset: r.reason for r in rejected_messages(log).collect()} == dict.fromkeys(range(3), "bad_timestamp")
    assert [r.kafka_offset for r in accepted_clicks(log).collect()] == [3]
