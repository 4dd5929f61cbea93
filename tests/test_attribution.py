import os
import random

import pytest

from clickscope.operators.asof import latest_before
from clickscope.plans import attribution
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_payments_and_rates_match_sql(spark, folder):
    assert_same(attribution.ad_payment_attribution(spark, folder), folder, attribution.AD_PAYMENT_ATTRIBUTION_SQL)
    assert_same(attribution.ad_ctr_daily(spark, folder), folder, attribution.AD_CTR_DAILY_SQL)


def test_latest_event_before_each_moment(spark):
    chance = random.Random(1)
    moments = [(chance.choice(["a", "b", None]), chance.randrange(200), i) for i in range(400)] + [("a", None, 400)]
    events = [(chance.choice(["a", "b", "c", None]), chance.randrange(200), chance.choice("xyz")) for _ in range(60)] + [("a", None, "x")]
    found = latest_before(
        spark.createDataFrame(moments, "k string, at_ms long, i int"), spark.createDataFrame(events, "k string, at_ms long, v string"),
        ["k"], ["v"], 25, slot_millis=10,
    )
    got = {r.i: tuple(r.found) if r.found else None for r in found.collect()}
    assert len(got) == len(moments)
    for key, at, i in moments:
        near = [(-t, v) for k, t, v in events if key is not None and k == key and None not in (t, at) and 0 <= at - t <= 25]
        assert got[i] == ((-min(near)[0], min(near)[1]) if near else None)
