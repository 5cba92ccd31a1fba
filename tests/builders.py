"""Small event tables built by tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from eventweave.sources.tables import PROCESS_EVENTS, TOPIC_MESSAGES, WRITER_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.fff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(name=None, bpi_id=None, timestamp=None, **extra) -> dict:
    base = {"header": None, "items": None, "legacy": None, "attrs": None, "name": name, "bpiId": bpi_id,
            "timestamp": timestamp, "priority": None, "retries": None, "flagged": None, "comment": None}
    base.update(extra)
    return base


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (partition, offset, bpiId, name, event_time[, arrival_time[, payload extras]])."""
    out = []
    for row in rows:
        partition, offset, bpi_id, name, event_time = row[:5]
        arrival = row[5] if len(row) > 5 and row[5] else event_time
        extra = row[6] if len(row) > 6 else {}
        out.append((bpi_id, partition, offset, ts(event_time), ts(arrival), 101,
                    payload(name, bpi_id, event_time, **extra)))
    return spark.createDataFrame(out, PROCESS_EVENTS)


def registry(spark: SparkSession, schemas: dict[int, list[str]]) -> DataFrame:
    """Writer schemas whose records have only nullable text fields, by id."""
    rows = [(i, "s", 1, json.dumps({"type": "record", "name": "E", "fields": [
        {"name": f, "type": ["null", "string"]} for f in fields]}), ts("2025-01-01 00:00:00")) for i, fields in schemas.items()]
    return spark.createDataFrame(rows, WRITER_SCHEMAS)


def framed(schema_id: int, *values: str | None) -> bytes:
    """A message of a schema with nullable text fields of less than 64 bytes."""
    body = b"".join(b"\x00" if v is None else b"\x02" + bytes([2 * len(v.encode())]) + v.encode() for v in values)
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Topic rows of (offset, time, value)."""
    return spark.createDataFrame([(b"k", value, "t", 0, offset, ts(time), 0) for offset, time, value in rows], TOPIC_MESSAGES)
