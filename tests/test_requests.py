import json
import re

from clickscope.operators.actions import top_category_sessions
from clickscope.plans import reports, requests
from clickscope.sources.tables import Tables
from tests.oracle import duck


def _reference_parse(text):
    """Plain-Python restatement of the request rules, used as the expected result."""
    if text is None:
        return False, requests.NO_PARAMS, None
    quoted = re.sub(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', text)
    try:
        obj = json.loads(quoted)
    except ValueError:
        return False, requests.NOT_AN_OBJECT, None
    if not isinstance(obj, dict):
        return False, requests.NOT_AN_OBJECT, None

    def get(k):
        v = obj.get(k)
        return None if v is None or v == "" else str(v)

    for key, reason in (("startDate", requests.BAD_START_DATE), ("endDate", requests.BAD_END_DATE)):
        v = get(key)
        if v is not None:
            import datetime

            try:
                if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
                    raise ValueError
                datetime.date.fromisoformat(v)
            except ValueError:
                return False, reason, None
    for key, reason in (("startAge", requests.BAD_START_AGE), ("endAge", requests.BAD_END_AGE)):
        v = get(key)
        if v is not None and not re.fullmatch(r"[+-]?\d+", v):
            return False, reason, None
    if get("targetPageFlow") is None:
        return False, requests.NO_PAGE_FLOW, None
    sa, ea = get("startAge"), get("endAge")
    return True, None, (get("startDate"), get("endDate"), None if sa is None else int(sa),
                        None if ea is None else int(ea), get("targetPageFlow").split(","))


def test_parse_matches_plain_python(spark, odd):
    got = {r.task_id: r for r in requests.parse_task_conditions(spark, odd).collect()}
    src = duck(odd, "SELECT task_id, params_json FROM task_condition")
    assert len(got) == len(src)
    for task_id, text in zip(src["task_id"], src["params_json"]):
        valid, reason, vals = _reference_parse(text)
        r = got[task_id]
        assert (r.valid, r.reason) == (valid, reason), (task_id, text, r)
        if valid:
            assert (r.start_date, r.end_date, r.start_age, r.end_age, list(r.pages)) == vals
        else:
            assert r.start_date is None and r.pages is None


def test_parse_edge_texts(spark):
    # Made-up request texts covering the lenient and broken forms.
    rows = [
        ("a", '{startAge: 20, endAge: "", targetPageFlow: "1,2"}'),
        ("b", "[1,2]"),
        ("c", '{"targetPageFlow": "1"} trailing'),
        ("d", '{"startDate": "2026-02-30", "targetPageFlow": "1"}'),
        ("e", '{"endAge": "4 0", "targetPageFlow": "1"}'),
        ("f", '{"startDate": "2026-03-01"}'),
    ]
    df = spark.createDataFrame(rows, "task_id string, params_json string")
    got = {r.task_id: r for r in requests.parse_requests(df).collect()}
    assert got["a"].valid and got["a"].start_age == 20 and got["a"].end_age is None
    assert got["b"].reason == requests.NOT_AN_OBJECT
    assert got["c"].reason == requests.NOT_AN_OBJECT
    assert got["d"].reason == requests.BAD_START_DATE
    assert got["e"].reason == requests.BAD_END_AGE
    assert got["f"].reason == requests.NO_PAGE_FLOW


def test_offline_run_equals_single_reports(spark, sf001):
    run = requests.offline_task_run(spark, sf001)
    parsed = requests.parse_task_conditions(spark, sf001).where("valid").collect()
    assert parsed
    for r in parsed:
        one = reports.category_top10_report(
            spark, sf001, r.start_date, r.end_date, r.start_age, r.end_age, task_id=r.task_id
        )
        got = sorted(tuple(x) for x in run.where(run.task_id == r.task_id).collect())
        want = sorted(tuple(x) for x in one.collect())
        assert got == want, r.task_id


def test_session_and_conversion_reports_equal_single_ones(spark, sf0001):
    run = requests.offline_reports(spark, sf0001)
    got = {k: [tuple(r) for r in run[k].collect()] for k in ("sessions", "conversion")}
    for r in requests.parse_task_conditions(spark, sf0001).where("valid").collect():
        bounds = (spark, sf0001, r.start_date, r.end_date, r.start_age, r.end_age)
        sessions = reports.category_session_top10_report(*bounds, task_id=r.task_id)
        rates = reports.page_conversion_report(*bounds, flow=",".join(r.pages), task_id=r.task_id)
        for key, one in (("sessions", sessions), ("conversion", rates)):
            assert sorted(x for x in got[key] if x[0] == r.task_id) == sorted(tuple(x) for x in one.select(run[key].columns).collect()), (key, r.task_id)


def test_offline_run_keeps_an_action_once(spark, sf0001):
    """However many requests want it, an action stands in the cohort once per row of its user."""
    kept = requests.offline_reports(spark, sf0001)["cohort"].count()
    tables = Tables(spark, sf0001)
    assert 0 < kept <= tables.user_visit_action.join(tables.user_info, "user_id").count()


def test_sessions_are_counted_by_segment_before_requests_add_them_up(spark):
    """A session second in both of its segments leads their union; one without an id counts too."""
    sessions = {("s1", "a"): 5, ("s1", "both"): 4, ("s2", "b"): 5, ("s2", "both"): 4, ("s1", None): 3, ("s2", None): 3}
    rows = [(segment, session, 7, None, None) for (segment, session), times in sessions.items() for _ in range(times)]
    actions = spark.createDataFrame(rows, "segment string, session_id string, click_category_id long, order_category_ids string, pay_category_ids string")
    segments = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s1"), (3, "s2")], "task_id int, segment string")
    top = spark.createDataFrame([(k, "7") for k in (1, 2, 3)], "task_id int, category_id string")

    def best(n):
        return top_category_sessions(actions, top, n, ["task_id"], segments)

    assert {tuple(r) for r in best(1).collect()} == {(1, "7", "a", 5), (2, "7", "b", 5), (3, "7", "both", 8)}
    assert {tuple(r)[2:] for r in best(2).where("task_id = 3").collect()} == {("both", 8), (None, 6)}
    assert "hashpartitioning(segment" in best(1)._jdf.queryExecution().executedPlan().toString()


def test_offline_run_writes_every_report(spark, sf0001):
    seen = {}
    names = requests.run_offline_tasks(spark, sf0001, lambda name, df: seen.__setitem__(name, df.count()))
    assert names == list(seen)
    assert set(seen) == {
        "rejected_requests", "category_top10", "category_top10_session_count", "page_conversion_rate", "area_click_top10",
    }
    assert seen["rejected_requests"] > 0 and seen["category_top10"] > 0
