from pyspark.sql import functions as F

from clickscope.functions.columns import format_percent, normalize_keyword, split_ids, text_seconds, utc_day_of_millis
from clickscope.functions.messages import decoded_fields, encode_ad_click, reject_reason


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_ids_follows_java_split(spark):
    cases = {
        "1,2,2": ["1", "2", "2"],
        "2,3,": ["2", "3"],
        "1,,2": ["1", "", "2"],
        "1, 2": ["1", " 2"],
        "": [""],
        ",,": [],
        ",1": ["", "1"],
    }
    for text, want in cases.items():
        assert _one(spark, split_ids, text) == want, text
    assert _one(spark, split_ids, None) is None


def test_percent_text_rounds_half_even_on_the_double(spark):
    cases = {1 / 32: "3.12%", 1 / 3: "33.33%", 0.5: "50.00%", 1.0: "100.00%", (1 - 0.8) - 0.2: "-0.00%", 0.0: "0.00%"}
    for ratio, want in cases.items():
        assert _one(spark, format_percent, ratio, "double") == want, ratio


def test_keyword_normalisation(spark):
    # Made-up keywords with Unicode spaces around them.
    assert _one(spark, normalize_keyword, "　 Phone\t") == "phone"
    assert _one(spark, normalize_keyword, "  ") == ""


def test_time_helpers(spark):
    assert _one(spark, text_seconds, "1970-01-02 00:00:01") == 86401
    assert _one(spark, text_seconds, "1970-01-02 0:00:01") is None
    assert _one(spark, utc_day_of_millis, 86_399_999, "bigint") == "1970-01-01"
    assert _one(spark, utc_day_of_millis, -1, "bigint") == "1969-12-31"


def test_message_decoding_and_encoding(spark):
    # Made-up messages, well-formed and broken.
    rows = [
        ("1772409902044,North,Dunmoor,42,7",),
        ("+1772409902044,North,Dunmoor,42,7,extra",),
        ("1772409902044,North,Dunmoor,42",),
        (" 1772409902044,North,Dunmoor,42,7",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "msg_value string")
    got = df.select(reject_reason().alias("reason"), *decoded_fields()).collect()
    assert [r.reason for r in got] == [None, None, "too_few_fields", "bad_timestamp", "too_few_fields", "too_few_fields"]
    assert (got[0].day, got[0].area, got[0].city, got[0].user_id, got[0].ad_id) == ("2026-03-02", "North", "Dunmoor", "42", "7")
    assert got[1].ts_ms == 1772409902044 and got[1].ad_id == "7"
    encoded = df.limit(2).select(*decoded_fields()).select(encode_ad_click().alias("m")).collect()
    assert [r.m for r in encoded] == ["1772409902044,North,Dunmoor,42,7"] * 2
