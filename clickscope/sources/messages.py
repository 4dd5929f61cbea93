"""The ad-click message log as a Kafka topic: reading it as a stream and publishing to it.

The record value is the message text; the record timestamp is the arrival
time. Both functions need the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_ad_log(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and expose the columns of the ``ads_log`` table.

    With no offsets stored in the query's checkpoint, reading starts at
    ``starting_offsets`` (the latest offsets in production); afterwards the
    checkpoint decides, so a restart neither skips nor repeats messages.
    ``max_offsets_per_trigger`` bounds a micro-batch, which bounds what any
    one key of a stateful job sees at once, for example after a backlog.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("msg_value"),
    )


def publish_messages(df: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Write ``df.msg_value`` as unkeyed messages to ``topic``."""
    writer = df.select(F.col("msg_value").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
