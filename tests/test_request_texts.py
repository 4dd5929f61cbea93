"""Hand-worked cases of request parameters, id lists and stored reports."""

from clickscope.functions.columns import split_ids
from clickscope.plans.requests import parse_requests
from clickscope.sources.writers import store_report

GOOD = '{targetPageFlow: "1,2,"}'


def test_one_object_and_plain_page_lists(spark):
    texts = {
        "plain": GOOD,
        "padded": f"\n {GOOD}\n",
        "two": f"{GOOD} {GOOD}",
        "list": f"{GOOD},{GOOD}",
        "brace": GOOD + "}",
        "cut": GOOD[:-1],
        "commas": '{targetPageFlow: ","}',
        "null": "null",
        "empty": "",
    }
    rows = parse_requests(spark.createDataFrame(list(texts.items()), "task_id string, params_json string")).collect()
    got = {r.task_id: r.pages for r in rows}
    assert got == {
        "plain": ["1", "2", ""], "padded": ["1", "2", ""], "commas": ["", ""],
        "two": None, "list": None, "brace": None, "cut": None, "null": None, "empty": None,
    }


def test_only_a_list_of_nothing_but_commas_names_nothing(spark):
    df = spark.createDataFrame([(",,",), (",\n",), ("1,,2,",)], "ids string")
    assert [r[0] for r in df.select(split_ids("ids")).collect()] == [[], ["", "\n"], ["1", "", "2"]]


def test_a_report_table_holds_the_last_run_only(spark):
    for name in ("category_top10", "category_top10_session_count"):
        # Report jobs of other tests may have stored this table with columns of their own.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        for run in ("first", "second"):
            store_report(name, spark.createDataFrame([(run, "7", 1)], "task_id string, category_id string, click_count long"))
        assert [r.task_id for r in spark.table(name).collect()] == ["second"]
        spark.sql(f"DROP TABLE {name}")
