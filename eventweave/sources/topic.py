"""The source topic: raw messages as Kafka delivers them, for batch backfill or streams.

Rows have Kafka's columns (key, value, topic, partition, offset, timestamp,
timestampType). The same transforms apply to ``spark.read`` of a message table, to the
``kafka`` source and to a file stream of message files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.text import utf8_text
from eventweave.functions.timeutil import truncate_ms

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A stream of the topic's messages. ``starting`` is ``latest`` for a live first start
    or ``earliest`` for a backfill; a restart resumes from the query's checkpoint.
    ``max_offsets_per_trigger`` bounds the rows per micro-batch."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_message_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                       stream: bool = False) -> DataFrame:
    """Message files with Kafka's columns, read as a table or as a stream of new files."""
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def key_text(col) -> "F.Column":
    return utf8_text(col)


def to_events(messages: DataFrame) -> DataFrame:
    """Messages as string-keyed events with broker time, partition, offset and raw value."""
    return messages.select(key_text(F.col("key")).alias("key"), truncate_ms(F.col("timestamp")).alias("event_time"),
                           "partition", "offset", "value")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are identical rows."""
    return messages.dropDuplicates(MESSAGE_KEY)


def audit_rows(messages: DataFrame) -> DataFrame:
    """Key and position of every consumed row, changing nothing."""
    return messages.select(key_text(F.col("key")).alias("key"), "partition", "offset", "timestamp")
