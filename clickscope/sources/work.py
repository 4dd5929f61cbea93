"""Work folders for job state, saved rounds and outputs read back.

Everything lives under the session's checkpoint folder, which on a
cluster names shared, reliable storage; nothing is written to a
machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    On a local master with no checkpoint folder configured, a fresh
    temporary folder is taken and set as the checkpoint folder; on a
    cluster the setting must be given.
    """
    ctx = spark.sparkContext
    current = ctx.getCheckpointDir()
    if not current:
        named = spark.conf.get("spark.checkpoint.dir", None) or ctx.getConf().get("spark.checkpoint.dir", None)
        if named:
            ctx.setCheckpointDir(named)
            current = ctx.getCheckpointDir()
    if not current:
        if not ctx.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        ctx.setCheckpointDir(tempfile.mkdtemp(prefix="clickscope-ck-"))
        current = ctx.getCheckpointDir()
    return current


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under :func:`work_root`."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Rounds:
    """Tables of an iterative job saved round by round under a fresh work folder.

    Saving a round as parquet and reading it back cuts the plan's lineage
    and resets its size estimates, which otherwise compound through
    repeated joins; the saved round also survives the loss of executors.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round={self.count}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)
