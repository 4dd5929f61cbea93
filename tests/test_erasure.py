import tempfile

import pytest

from clickscope.plans import erasure
from clickscope.plans.warehouse import load_tables


def _rows(spark, database):
    return {t: sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in erasure.USER_TABLES}


@pytest.fixture
def database(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS erasure_test")
    load_tables(spark, odd, erasure.USER_TABLES, "erasure_test")
    return "erasure_test"


def test_users_are_erased_everywhere(spark, database):
    before = _rows(spark, database)
    users = erasure.users_under_age(spark.table(f"{database}.user_info"), 30)
    ids = {str(r.user_id) for r in users.collect()}
    theirs = {t: [] for t in erasure.USER_TABLES}
    for t in erasure.USER_TABLES:
        for r in spark.table(f"{database}.{t}").collect():
            user = (r.msg_value or "").split(",")[3:4] if t == "ads_log" else [str(r.user_id)]
            theirs[t] += [str(r)] if user and user[0] in ids else []
    report = {r.table_name: r for r in erasure.erase_users(users, database, tempfile.mkdtemp(prefix="run-erase-")).collect()}
    after = _rows(spark, database)
    for t in erasure.USER_TABLES:
        assert sorted([*after[t], *theirs[t]]) == before[t]
        assert (report[t].removed, report[t].kept) == (len(theirs[t]), len(after[t])) and theirs[t]
    again = erasure.erase_users(users.sparkSession.createDataFrame([(int(i),) for i in ids], "user_id long"), database, tempfile.mkdtemp(prefix="run-erase-"))
    assert all(r.removed == 0 and r.users == 0 for r in again.collect()) and _rows(spark, database) == after


def test_an_erasure_that_stopped_is_completed(spark, database, monkeypatch):
    users = spark.createDataFrame([(r.user_id,) for r in spark.table(f"{database}.user_info").limit(20).collect()], "user_id long")
    work_dir = tempfile.mkdtemp(prefix="run-erase-")
    real, calls = erasure.user_of, []

    def stops(table):
        calls.append(table)
        if len(calls) == 6:
            raise RuntimeError("stopped")
        return real(table)

    monkeypatch.setattr(erasure, "user_of", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_users(users, database, work_dir)
    monkeypatch.setattr(erasure, "user_of", real)
    first = {r.table_name: (r.removed, r.kept) for r in erasure.erase_users(users, database, work_dir).collect()}
    assert {t: kept for t, (_, kept) in first.items()} == {t: len(rows) for t, rows in _rows(spark, database).items()}
    assert first["user_info"][0] >= 20 and first["user_visit_action"][0] > 0
    assert {r.table_name: (r.removed, r.kept) for r in erasure.erase_users(users, database, work_dir).collect()} == first
