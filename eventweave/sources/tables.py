"""Declared schemas of the tables the jobs read, and readers that apply them.

Reading with a declared schema keeps plans stable when files differ in optional columns,
and lets Parquet prune nested payload fields to those a query touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable)


#: Union of all writer schemas' fields, in stored order; fields a writer lacks are null.
PAYLOAD_SCHEMA = _s(
    _f("header", _s(_f("name", StringType()), _f("source", StringType()),
                    _f("trace", _s(_f("bpiId", StringType()), _f("span", StringType()))))),
    _f("items", ArrayType(_s(_f("bpiId", StringType()), _f("sku", StringType()),
                             _f("qty", IntegerType()), _f("amount", DoubleType())), True)),
    _f("legacy", _s(_f("name", BinaryType()), _f("bpiId", BinaryType()))),
    _f("attrs", MapType(StringType(), BinaryType(), True)),
    _f("name", StringType()),
    _f("bpiId", StringType()),
    _f("timestamp", StringType()),
    _f("priority", LongType()),
    _f("retries", IntegerType()),
    _f("flagged", BooleanType()),
    _f("comment", StringType()),
)

PROCESS_EVENTS = _s(
    _f("key", StringType()),
    _f("partition", IntegerType()),
    _f("offset", LongType()),
    _f("event_time", TimestampType()),
    _f("arrival_time", TimestampType()),
    _f("schema_id", IntegerType()),
    _f("payload", PAYLOAD_SCHEMA),
)

TOPIC_MESSAGES = _s(
    _f("key", BinaryType()),
    _f("value", BinaryType()),
    _f("topic", StringType()),
    _f("partition", IntegerType()),
    _f("offset", LongType()),
    _f("timestamp", TimestampType()),
    _f("timestampType", IntegerType()),
)

WRITER_SCHEMAS = _s(
    _f("schema_id", IntegerType()),
    _f("subject", StringType()),
    _f("version", IntegerType()),
    _f("schema_json", StringType()),
    _f("registered_at", TimestampType()),
)

RELATED_EVENTS = ArrayType(MapType(StringType(), StringType(), True), True)

INDEX_WRITES = _s(
    _f("write_id", LongType()),
    _f("index_name", StringType()),
    _f("id", StringType()),
    _f("latestUpdateTimestamp", StringType()),
    _f("startEventAdded", BooleanType()),
    _f("relatedEvents", RELATED_EVENTS),
    _f("write_time", TimestampType()),
)

SESSION_BUFFER = _s(
    _f("batch_id", LongType()),
    _f("id", StringType()),
    _f("session_start", TimestampType()),
    _f("session_end", TimestampType()),
    _f("latestUpdateTimestamp", StringType()),
    _f("startEventAdded", BooleanType()),
    _f("relatedEvents", RELATED_EVENTS),
)

PROCESSED_KEYS = _s(
    _f("batch_id", LongType()),
    _f("id", StringType()),
    _f("marked_at", TimestampType()),
)

#: Shared click-stream table used to exercise the flow on other data.
EVENTS = _s(
    _f("event_id", LongType()),
    _f("ts", TimestampNTZType()),
    _f("user_id", LongType()),
    _f("event_type", StringType()),
    _f("value", DoubleType()),
    _f("props", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "process_events": PROCESS_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "writer_schemas": WRITER_SCHEMAS,
    "index_writes": INDEX_WRITES,
    "session_buffer": SESSION_BUFFER,
    "processed_keys": PROCESSED_KEYS,
    "events": EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
