import os
import tempfile

from pyspark.sql import functions as F

from clickscope.plans import loads
from clickscope.plans.requests import run_offline_tasks
from clickscope.sources.writers import jdbc_report_sink, jdbc_truncate_load
from tests.oracle import assert_same, duck

def test_load_action_log_keeps_valid_rows(spark, odd):
    assert_same(loads.load_action_log(spark, odd), odd, loads.LOAD_ACTION_LOG_SQL)


def test_action_reject_reasons(spark):
    # Made-up rows, one per way an action row can break the schema.
    rows = [
        ("2026-02-30", 1, "s", "2026-02-28 10:00:00"),
        ("2026-03-01", 1, "s", "2026-03-01 24:00:00"),
        ("2026-03-01", 1, None, "2026-03-01 10:00:00"),
        ("2026-03-01", None, "s", "2026-03-01 10:00:00"),
        ("2026-3-01", 1, "s", "2026-03-01 10:00:00"),
        ("2026-03-01", 1, "s", "2026-03-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "date string, user_id bigint, session_id string, action_time string")
    got = [r[0] for r in df.select(loads.action_reject_reason()).collect()]
    assert got == [loads.BAD_DATE, loads.BAD_ACTION_TIME, loads.NO_SESSION, loads.NO_USER, loads.BAD_DATE, None]


def test_replace_dimension_tables(spark, odd):
    got = {r.table_name: r.row_count for r in loads.replace_dimension_tables(spark, odd).collect()}
    for name in loads.DIMENSIONS:
        assert got[name] == int(duck(odd, f"SELECT count(*) AS n FROM {name}")["n"][0])
        assert_same(spark.table(name), odd, f"SELECT * FROM {name}")


def test_counter_merge_adds_inserts_and_ignores_reruns(spark):
    # Made-up counters.
    table = tempfile.mkdtemp(prefix="run-counters-") + "/t"
    first = spark.createDataFrame([("d1", "u1", "a", 3), ("d2", "u1", "a", 1)], "day string, user_id string, ad_id string, click_count bigint")
    second = spark.createDataFrame([("d2", "u1", "a", 2), ("d2", "u2", "a", 5)], "day string, user_id string, ad_id string, click_count bigint")
    assert loads.merge_counter_slice(spark, table, first, "s1")
    assert loads.merge_counter_slice(spark, table, second, "s2")
    assert not loads.merge_counter_slice(spark, table, second, "s2")
    got = sorted(tuple(r) for r in loads.read_counter_table(spark, table).collect())
    assert got == [("d1", "u1", "a", 3), ("d2", "u1", "a", 3), ("d2", "u2", "a", 5)]


def test_jdbc_report_tables_on_embedded_derby(spark, sf0001):
    url = f"jdbc:derby:memory:reports{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    names = run_offline_tasks(spark, sf0001, jdbc_report_sink(url, props))
    for name in names:
        back = spark.read.jdbc(url, name.upper(), properties=props)
        assert back.count() >= 0
    cats = spark.read.jdbc(url, "CATEGORY_TOP10", properties=props)
    assert cats.count() > 0
    # A second load truncates: the row count stays the same.
    before = cats.count()
    run_offline_tasks(spark, sf0001, jdbc_report_sink(url, props))
    assert spark.read.jdbc(url, "CATEGORY_TOP10", properties=props).count() == before


def test_truncate_load_inserts_by_position(spark):
    url = f"jdbc:derby:memory:pos{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("t", "1->2", "50.00%")], "task_id string, page_flow string, rate string")
    jdbc_truncate_load(df, url, "RATES", ["TASKID", "STEP", "RATE"], props)
    jdbc_truncate_load(df.withColumn("rate", F.lit("10.00%")), url, "RATES", ["TASKID", "STEP", "RATE"], props)
    rows = spark.read.jdbc(url, "RATES", properties=props).collect()
    assert [tuple(r) for r in rows] == [("t", "1->2", "10.00%")]


def test_replacing_dimensions_twice_keeps_one_copy(spark, sf0001):
    first = {r.table_name: r.row_count for r in loads.replace_dimension_tables(spark, sf0001).collect()}
    second = {r.table_name: r.row_count for r in loads.replace_dimension_tables(spark, sf0001).collect()}
    assert first == second
    assert spark.table("user_info").count() == first["user_info"]


def test_load_writes_rejects_with_reasons_in_the_same_pass(spark, odd):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-load-") + "/actions"
    table, rejects = loads.load_actions(spark.read.parquet(f"{odd}/user_visit_action.parquet"), root)
    kept = loads.read_action_table(spark, table).count()
    bad = loads.read_rejected_actions(spark, rejects)
    total = int(duck(odd, "SELECT count(*) AS n FROM user_visit_action")["n"][0])
    assert kept + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_load_quarantines_broken_rows(spark):
    import tempfile

    # Made-up rows: one fits, three break the schema.
    rows = [
        ("2026-03-01", 1, "s", 1, "2026-03-01 10:00:00"),
        ("2026-02-30", 1, "s", 1, "2026-03-01 10:00:00"),
        ("2026-03-01", None, "s", 1, "2026-03-01 10:00:00"),
        ("2026-03-01", 1, "s", 1, "2026-03-01 25:00:00"),
    ]
    df = spark.createDataFrame(rows, "date string, user_id bigint, session_id string, page_id bigint, action_time string")
    for c in loads.ACTION_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(loads.USER_VISIT_ACTION[c].dataType))
    root = tempfile.mkdtemp(prefix="run-load-") + "/actions"
    table, rejects = loads.load_actions(df.select(*loads.ACTION_COLUMNS), root)
    assert loads.read_action_table(spark, table).count() == 1
    got = sorted(r.reason for r in loads.read_rejected_actions(spark, rejects).collect())
    assert got == sorted([loads.BAD_DATE, loads.NO_USER, loads.BAD_ACTION_TIME])


def test_replacing_date_partitions_leaves_other_dates(spark):
    import tempfile

    from clickscope.sources.writers import replace_date_partitions, write_partitioned

    def actions(rows):
        df = spark.createDataFrame(rows, "date string, session_id string, page_id bigint")
        for c in loads.ACTION_COLUMNS:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(loads.USER_VISIT_ACTION[c].dataType))
        return df.select(*loads.ACTION_COLUMNS)

    # Made-up rows over three dates; the new load covers one of them.
    path = tempfile.mkdtemp(prefix="run-parts-") + "/t"
    write_partitioned(actions([("d1", "a", 1), ("d2", "b", 2), ("d2", "b", 2), ("d3", "c", 3)]), path)
    batch = actions([("d2", "x", 9)])
    replace_date_partitions(batch, path)
    replace_date_partitions(batch, path)
    got = sorted((r.date, r.session_id, r.page_id) for r in loads.read_action_table(spark, path).collect())
    assert got == [("d1", "a", 1), ("d2", "x", 9), ("d3", "c", 3)]


def test_catalog_tables_read_back_under_their_schema(spark, sf0001):
    from clickscope.sources.tables import SCHEMAS, scan_catalog_table

    loads.replace_dimension_tables(spark, sf0001)
    for name in loads.DIMENSIONS:
        df = scan_catalog_table(spark, name)
        assert df.schema == SCHEMAS[name]
        assert df.count() == spark.read.parquet(f"{sf0001}/{name}.parquet").count()
