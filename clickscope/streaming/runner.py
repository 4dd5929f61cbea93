"""Starting and finishing streaming queries that write through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Micro-batch interval of the production trigger.
TRIGGER_INTERVAL = "2 seconds"
# Trigger that reads everything available, in as many batches as the source allows, then stops.
AVAILABLE_NOW = {"availableNow": True}
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_foreach_batch(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start ``df`` with ``handler(batch, batch_id)`` per micro-batch, offsets and state in ``checkpoint``.

    ``state_partitions`` fixes the number of partitions of the query's
    stateful operators (one state store each). A query takes it from the
    session when it first starts and keeps it in its checkpoint, so it is
    applied only while starting; the session's own setting is restored.
    With ``state_on_disk`` the state lies in RocksDB, whose memory is
    bounded per executor, for state that grows with the stream.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    settings = {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}
    if state_on_disk:
        settings |= ON_DISK
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def default_state_partitions(spark) -> int:
    """State partitions for a run over a whole data folder: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with a finite trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
