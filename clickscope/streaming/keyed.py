"""Tables updated by key from a stream, safe to replay.

Structured Streaming's file sinks only append, so a table "updated by
key" is kept as one folder per micro-batch holding the rows that batch
changed, each with its new value:
``<path>/bucket=<n // 1000>/batch_id=<n>/[<partition>=<value>/]``. A
replayed batch rewrites the same folder with the same rows, so a restart
after a failure between the write and the commit neither loses nor
doubles anything.

The current table is the newest row of each key. :func:`compact` folds
the changes up to a batch into ``<path>/snapshot=<n>/``; readers start
from the newest complete snapshot and open only the buckets of later
batches, so a read lists and scans the table plus the batches since the
last compaction, not the whole history. Tables may be partitioned by a
column (for example the day of a counter); a reader's ``where`` on that
column then skips the other partitions entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.sources.work import new_work_dir, work_root  # re-exported for callers of this module

BATCH_COL = "batch_id"
# Batch folders per bucket folder.
BATCHES_PER_BUCKET = 1000
# Micro-batches between two compactions of a table.
COMPACT_EVERY = 500


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, bool]]:
    """(number, complete) of the child folders ``<prefix><number>`` of ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[len(prefix):]), done))
    return sorted(out)


def batch_folder(path: str, batch_id: int) -> str:
    """The folder holding the rows micro-batch ``batch_id`` wrote under ``path``."""
    return f"{path}/bucket={batch_id // BATCHES_PER_BUCKET}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the rows one micro-batch changed; a rerun of the batch replaces them."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(path, batch_id))


def update_table(
    df: DataFrame, path: str, batch_id: int, keys: Sequence[str], schema: T.StructType, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch's changes; every ``COMPACT_EVERY`` batches the table is compacted too.

    A reader thus never opens more than that many batches besides the
    table itself, however long the stream has run.
    """
    write_batch(df, path, batch_id, partition_by)
    if compaction_due(batch_id):
        compact(df.sparkSession, path, keys, schema, batch_id, partition_by)


def compaction_due(batch_id: int) -> bool:
    """Whether tables are compacted after this micro-batch."""
    return (batch_id + 1) % COMPACT_EVERY == 0


def read_changes(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    before: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Every change row with its ``batch_id``; the newest snapshot counts as its batch.

    ``before`` keeps only batches strictly before it (the state a batch saw
    when it started); ``where`` filters rows, and prunes folders when it
    names a partition column.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    snaps = [n for n, done in _children(spark, path, "snapshot=") if done and (before is None or n < before)]
    floor = snaps[-1] if snaps else None
    parts = []
    if floor is not None:
        snap = spark.read.schema(schema).parquet(f"{path}/snapshot={floor}")
        parts.append(snap.withColumn(BATCH_COL, F.lit(floor).cast("bigint")))
    low = 0 if floor is None else (floor + 1) // BATCHES_PER_BUCKET
    high = None if before is None else (before - 1) // BATCHES_PER_BUCKET
    buckets = [
        f"{path}/bucket={n}" for n, _ in _children(spark, path, "bucket=") if n >= low and (high is None or n <= high)
    ]
    if buckets:
        with_bucket = T.StructType([*full.fields, T.StructField("bucket", T.LongType())])
        batches = spark.read.schema(with_bucket).option("basePath", path).parquet(*buckets)
        if floor is not None:
            batches = batches.where(F.col(BATCH_COL) > floor)
        if before is not None:
            batches = batches.where(F.col(BATCH_COL) < before)
        parts.append(batches.select(*full.fieldNames()))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if where is None else out.where(where)


def read_latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
    before: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The table as of ``before`` (or now): the newest row of each key (rows passing ``where``)."""
    changes = read_changes(spark, path, schema, before, where)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return changes.select(*keys).distinct()
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def read_newest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows written by the newest complete batch under ``path`` (for a table republished whole each batch).

    A batch folder without its success marker (a write cut short) is skipped.
    """
    for bucket in reversed([n for n, _ in _children(spark, path, "bucket=")]):
        done = [n for n, ok in _children(spark, f"{path}/bucket={bucket}", f"{BATCH_COL}=") if ok]
        if done:
            return spark.read.schema(schema).parquet(batch_folder(path, done[-1]))
    return spark.createDataFrame([], schema)


def compact(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
    upto: int,
    partition_by: Sequence[str] = (),
    where: Column | None = None,
) -> str:
    """Fold every change up to batch ``upto`` into ``snapshot=<upto>``.

    Batches after ``upto`` stay as they are; readers then start from the
    snapshot. The batch folders it folded are left for the caller's
    retention policy; readers no longer open them. Rows that fail ``where``
    leave the table.
    """
    table = read_latest(spark, path, keys, schema, before=upto + 1)
    table = table if where is None else table.where(where)
    target = f"{path}/snapshot={upto}"
    table.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    return target
