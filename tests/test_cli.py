import tempfile

from clickscope.__main__ import main


def test_cli_runs_a_job_with_parameters(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-cli-") + "/top"
    main(["plans.reports.category_top10_report", sf0001, "--out", out, "--set", "end_date=2026-03-09", "--set", "n=5"])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
    assert {r.task_id for r in rows} and len({r.task_id for r in rows}) == 1
