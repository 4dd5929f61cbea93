"""Small hand-built inputs with results worked out by hand from the rules."""

from pyspark.sql import DataFrame

from clickscope.functions.columns import format_percent
from clickscope.operators import actions as act
from clickscope.operators import ads as ad
from clickscope.operators.areas import area_product_counts, area_top_products, enrich_clicks
from clickscope.operators.funnel import flow_steps, page_conversion

ACTION_DDL = (
    "session_id string, page_id bigint, action_time string, click_category_id bigint, "
    "order_category_ids string, pay_category_ids string"
)


def test_category_and_session_ranking(spark):
    rows = [
        ("s1", 1, "2026-03-01 10:00:00", 1, None, None),
        ("s1", 1, "2026-03-01 10:00:01", 1, None, None),
        ("s2", 1, "2026-03-01 10:00:02", 2, None, None),
        ("s2", 1, "2026-03-01 10:00:03", 2, "3", None),  # a click wins over an order
        ("s1", 1, "2026-03-01 10:00:04", -1, "1,2,2", None),  # a repeated id counts twice
        ("s2", 1, "2026-03-01 10:00:05", -1, "1", "3"),  # an order wins over a payment
        ("s2", 1, "2026-03-01 10:00:06", -1, None, "2,3,"),  # a trailing comma names nothing
        ("s3", 1, "2026-03-01 10:00:07", -1, None, None),  # a search, ignored
    ]
    actions = spark.createDataFrame(rows, ACTION_DDL)
    top = act.top_categories(actions, 10).collect()
    assert [tuple(r) for r in top] == [("2", 2, 2, 1), ("1", 2, 2, 0), ("3", 0, 0, 1)]
    top2 = act.top_categories(actions, 2)
    sessions = act.top_category_sessions(actions, top2, 10).collect()
    assert sorted(tuple(r) for r in sessions) == [("1", "s1", 3), ("1", "s2", 1), ("2", "s1", 1), ("2", "s2", 3)]


def test_funnel_conversion(spark):
    def session(sid, pages):
        return [(sid, p, f"2026-03-01 10:00:{i:02d}", -1, None, None) for i, p in enumerate(pages)]

    rows = session("s1", [1, 2, 3]) + session("s2", [1, 9, 2]) + session("s3", [1, 1, 3]) + session("s4", [2]) + session("s5", [4])
    actions = spark.createDataFrame(rows, ACTION_DDL)
    conv = page_conversion(actions, flow_steps(spark, "1,2,3,4"))
    got = sorted(tuple(r) for r in conv.select("page_flow", format_percent("ratio")).collect())
    assert got == [("1->2", "50.00%"), ("2->3", "33.33%")]


def test_area_top3_with_city_remark(spark):
    cities = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "X")], "city_id bigint, city_name string, area string")
    products = spark.createDataFrame(
        [(1, "p1"), (2, "p2"), (3, "p3"), (4, "p4"), (5, "p1"), (6, "p6")], "product_id bigint, product_name string"
    )
    clicks = [(1, 1, 3), (2, 1, 2), (3, 5, 1), (1, 2, 4), (2, 2, 1), (1, 3, 2), (2, 4, 1), (3, 4, 1), (1, 6, 1)]
    rows = [(city, product) for city, product, n in clicks for _ in range(n)]
    actions = spark.createDataFrame(rows, "city_id bigint, click_product_id bigint")
    top = area_top_products(area_product_counts(enrich_clicks(actions, cities, products)), 3)
    got = sorted(tuple(r) for r in top.select("product_name", "click_count", "remark").collect())
    assert got == [
        ("p1", 6, "A:50.00%, B:33.33%, 其他:16.67%"),
        ("p2", 5, "A:80.00%, B:20.00%, 其他:-0.00%"),
        ("p3", 2, "A:100.00%, 其他:0.00%"),
        ("p4", 2, "B:50.00%, C:50.00%, 其他:0.00%"),
    ]


BLACKLIST_CLICKS = [
    (0, "2019-07-20", "u1", "a1", 2),  # at the threshold, no ban
    (0, "2019-07-20", "u2", "a1", 2),
    (0, "2019-07-20", "u2", "a2", 2),  # ads are counted apart
    (1, "2019-07-20", "u1", "a1", 2),  # crosses: both clicks count
    (1, "2019-07-21", "u2", "a1", 1),  # days are counted apart
    (2, "2019-07-21", "u1", "a2", 1),  # dropped: a ban covers every ad and day
    (2, "2019-07-20", "u2", "a1", 1),  # a late click counts and bans
    (3, "2019-07-21", "u2", "a1", 1),  # dropped
]
FINAL_COUNTERS = [
    ("2019-07-20", "u1", "a1", 4),
    ("2019-07-20", "u2", "a1", 3),
    ("2019-07-20", "u2", "a2", 2),
    ("2019-07-21", "u2", "a1", 1),
]


def _clicks(spark, batches=None) -> DataFrame:
    rows = [(b, d, u, a) for b, d, u, a, n in BLACKLIST_CLICKS for _ in range(n) if batches is None or b in batches]
    return spark.createDataFrame(rows, "batch long, day string, user_id string, ad_id string")


def test_blacklist_all_batches_at_once(spark):
    result = ad.apply_ban_rule(_clicks(spark), threshold=2)
    assert sorted((r.user_id, r.ban_batch) for r in result["bans"].collect()) == [("u1", 1), ("u2", 2)]
    assert sorted(tuple(r) for r in result["counters"].select("day", "user_id", "ad_id", "click_count").collect()) == FINAL_COUNTERS
    dropped = sorted((r.day, r.user_id, r.ad_id, r.n) for r in result["dropped"].collect())
    assert dropped == [("2019-07-21", "u1", "a2", 1), ("2019-07-21", "u2", "a1", 1)]


def test_blacklist_batch_by_batch_with_carried_state(spark):
    counters, bans = None, None
    for b in range(4):
        result = ad.apply_ban_rule(_clicks(spark, {b}), threshold=2, prior_counts=counters, prior_bans=bans)
        changed = result["counters"].select("day", "user_id", "ad_id", "click_count")
        if counters is None:
            counters = changed
        else:
            keys = ["day", "user_id", "ad_id"]
            counters = counters.join(changed, keys, "left_anti").unionByName(changed)
        new_bans = result["bans"].select("user_id", "ban_batch")
        bans = new_bans if bans is None else bans.unionByName(new_bans)
        counters, bans = spark.createDataFrame(counters.collect(), counters.schema), spark.createDataFrame(bans.collect(), bans.schema)
        listed = sorted(r.user_id for r in bans.collect())
        assert listed == [[], ["u1"], ["u1", "u2"], ["u1", "u2"]][b]
    assert sorted(tuple(r) for r in counters.collect()) == FINAL_COUNTERS


def test_blacklist_ban_batch_split_over_two_calls(spark):
    # Arrival batch 1 reaches the job in two parts; both of its clicks count.
    first = spark.createDataFrame(
        [(0, "d", "u1", "a1"), (0, "d", "u1", "a1"), (1, "d", "u1", "a1")], "batch long, day string, user_id string, ad_id string"
    )
    part = ad.apply_ban_rule(first, threshold=2)
    counters = part["counters"].select("day", "user_id", "ad_id", "click_count")
    bans = part["bans"]
    assert [tuple(r) for r in bans.select("user_id", "ban_batch").collect()] == [("u1", 1)]
    rest = spark.createDataFrame([(1, "d", "u1", "a1"), (2, "d", "u1", "a1")], "batch long, day string, user_id string, ad_id string")
    result = ad.apply_ban_rule(rest, threshold=2, prior_counts=counters, prior_bans=bans)
    assert [tuple(r) for r in result["counters"].select("day", "user_id", "ad_id", "click_count").collect()] == [("d", "u1", "a1", 4)]
    assert result["bans"].count() == 0
    assert [tuple(r) for r in result["dropped"].select("day", "user_id", "ad_id", "n").collect()] == [("d", "u1", "a1", 1)]


def test_repeated_flow_step_is_reported_once(spark):
    rows = [("s1", p, f"2026-03-01 10:00:{i:02d}", -1, None, None) for i, p in enumerate([1, 2, 1, 2])]
    actions = spark.createDataFrame(rows, ACTION_DDL)
    conv = page_conversion(actions, flow_steps(spark, "1,2,1,2"))
    got = sorted((r.page_flow, r.transitions, r.views) for r in conv.collect())
    assert got == [("1->2", 2, 2), ("2->1", 1, 2)]
