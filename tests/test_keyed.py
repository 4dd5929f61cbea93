from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.streaming import keyed

SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_by_key_across_buckets_snapshots_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_BUCKET", 2)
    path = keyed.new_work_dir(spark, "keyed-test")
    # Made-up changes: batch n sets key "a" of day d1 to n, and key "b" of day d2 on even batches.
    for n in range(7):
        rows = [("d1", "a", n)] + ([("d2", "b", 10 * n)] if n % 2 == 0 else [])
        keyed.write_batch(spark.createDataFrame(rows, SCHEMA), path, n, partition_by=["day"])
        if n == 3:
            keyed.compact(spark, path, ["day", "k"], SCHEMA, 3, partition_by=["day"])
    latest = keyed.read_latest(spark, path, ["day", "k"], SCHEMA)
    assert _rows(latest.select("day", "k", "v")) == [("d1", "a", 6), ("d2", "b", 60)]
    before5 = keyed.read_latest(spark, path, ["day", "k"], SCHEMA, before=5)
    assert _rows(before5.select("day", "k", "v")) == [("d1", "a", 4), ("d2", "b", 40)]
    before3 = keyed.read_latest(spark, path, ["day", "k"], SCHEMA, before=3)
    assert _rows(before3.select("day", "k", "v")) == [("d1", "a", 2), ("d2", "b", 20)]
    only_d2 = keyed.read_latest(spark, path, ["day", "k"], SCHEMA, where=F.col("day") == "d2")
    assert _rows(only_d2.select("day", "k", "v")) == [("d2", "b", 60)]
    assert _rows(keyed.read_newest_batch(spark, path, SCHEMA).select("day", "k", "v")) == [("d1", "a", 6), ("d2", "b", 60)]


def test_replayed_batch_replaces_its_rows(spark):
    path = keyed.new_work_dir(spark, "keyed-replay")
    keyed.write_batch(spark.createDataFrame([("d", "a", 1), ("d", "b", 1)], SCHEMA), path, 0)
    keyed.write_batch(spark.createDataFrame([("d", "a", 1), ("d", "b", 1)], SCHEMA), path, 0)
    assert keyed.read_changes(spark, path, SCHEMA).count() == 2


def test_day_filter_prunes_partitions(spark):
    path = keyed.new_work_dir(spark, "keyed-prune")
    # Made-up counters over three days.
    rows = [("d1", "a", 1), ("d2", "a", 2), ("d3", "a", 3)]
    keyed.write_batch(spark.createDataFrame(rows, SCHEMA), path, 0, partition_by=["day"])
    df = keyed.read_latest(spark, path, ["day", "k"], SCHEMA, where=F.col("day").isin(["d2"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "d2" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert _rows(df.select("day", "k", "v")) == [("d2", "a", 2)]


def test_newest_batch_skips_an_interrupted_write(spark, monkeypatch):
    import os

    monkeypatch.setattr(keyed, "BATCHES_PER_BUCKET", 2)
    path = keyed.new_work_dir(spark, "keyed-newest")
    keyed.write_batch(spark.createDataFrame([("d", "a", 1)], SCHEMA), path, 1)
    keyed.write_batch(spark.createDataFrame([("d", "a", 2)], SCHEMA), path, 2)
    # As if the write of batch 2 had stopped before finishing.
    os.remove(os.path.join(keyed.batch_folder(path, 2).removeprefix("file:"), "_SUCCESS"))
    assert _rows(keyed.read_newest_batch(spark, path, SCHEMA).select("day", "k", "v")) == [("d", "a", 1)]


def test_late_batches_open_no_more_files_than_early_ones(spark, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 3)
    path = keyed.new_work_dir(spark, "keyed-files")
    opened = []
    # Made-up changes of one key.
    for n in range(9):
        keyed.update_table(spark.createDataFrame([("d", "a", n)], SCHEMA).coalesce(1), path, n, ["day", "k"], SCHEMA)
        opened.append(keyed.read_changes(spark, path, SCHEMA).select(F.input_file_name()).distinct().count())
    assert max(opened[3:]) <= 3
    assert _rows(keyed.read_latest(spark, path, ["day", "k"], SCHEMA).select("day", "k", "v")) == [("d", "a", 8)]
