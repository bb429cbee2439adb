"""Message streams: search logs and crawled articles as they are delivered.

A message has ``msg_offset`` (unique per record in the topic), ``msg_partition``,
``msg_time`` (arrival) and the raw ``value`` text.  The same shape comes from
a broker topic or from files of messages landed in a folder; the ingestion
jobs do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_time timestamp_ntz, value string"


def file_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of messages from Parquet files appearing under ``path``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def broker_message_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of messages from a Kafka topic, from the earliest offset on first start.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked
    by the query's checkpoint, so a restart resumes after the last committed
    batch.  Broker offsets are unique per partition, so records are keyed by
    (msg_partition, msg_offset).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )
