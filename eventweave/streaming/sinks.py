"""Idempotent sinks for micro-batches.

Each micro-batch is written to its own folder named by its batch id, replacing that
folder if the batch is replayed after a failure, so a replay changes nothing. Readers
reduce over all batch folders (last write wins by an explicit order), so a late batch
can never replace a newer document.
"""

from __future__ import annotations

import os
import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows written by batch sinks under ``root`` (a ``batch`` column is added)."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def run_available(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, query_name: str | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run a stream until its source has nothing more, then stop; progress is kept in
    ``checkpoint`` so a later run resumes after the last committed batch.

    Either ``batch_fn`` (a foreachBatch function) or ``sink_path`` (an append-only
    Parquet sink with exactly-once commits) receives the rows.
    """
    _listener(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path).outputMode("append")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


@dataclass
class _Totals:
    """What one run of a query has reported so far."""

    batches: int = 0
    batches_with_rows: int = 0
    rows_read: int = 0
    busy_ms: int = 0
    peak_state_rows: int = 0
    dropped_late_rows: int = 0
    ended: threading.Event = field(default_factory=threading.Event)


class _ProgressListener(StreamingQueryListener):
    """Adds up every batch's progress by query run; Spark itself keeps only the last ones."""

    def __init__(self) -> None:
        self.runs: dict[str, _Totals] = defaultdict(_Totals)

    def onQueryStarted(self, event) -> None:
        self.runs[str(event.runId)]

    def onQueryProgress(self, event) -> None:
        progress, totals = event.progress, self.runs[str(event.progress.runId)]
        totals.batches += 1
        totals.batches_with_rows += progress.numInputRows > 0
        totals.rows_read += progress.numInputRows
        totals.busy_ms += progress.durationMs.get("triggerExecution", 0)
        totals.peak_state_rows = max(totals.peak_state_rows, sum(op.numRowsTotal for op in progress.stateOperators))
        totals.dropped_late_rows += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.runs[str(event.runId)].ended.set()


_LISTENER = "_eventweave_progress"


def _listener(spark: SparkSession) -> _ProgressListener:
    """The session's progress listener, added on first use."""
    if not hasattr(spark, _LISTENER):
        listener = _ProgressListener()
        spark.streams.addListener(listener)
        setattr(spark, _LISTENER, listener)
    return getattr(spark, _LISTENER)


def progress_summary(spark: SparkSession, query: StreamingQuery) -> dict:
    """Totals over all batches of a query so far: batches, those that read any rows, rows
    read, seconds spent in triggers, rows read per busy second, the largest state held by its
    stateful operators after a batch, and rows dropped as too late.

    Rows read count once per scan: a source both sides of a stream join read counts twice.
    """
    totals = _listener(spark).runs[str(query.runId)]
    if not query.isActive:
        totals.ended.wait(60)  # events arrive shortly after the query has ended
    return {
        "batches": totals.batches,
        "batches_with_rows": totals.batches_with_rows,
        "rows_read": totals.rows_read,
        "busy_seconds": round(totals.busy_ms / 1000.0, 3),
        "rows_per_second": round(totals.rows_read * 1000.0 / totals.busy_ms, 1) if totals.busy_ms else 0.0,
        "peak_state_rows": totals.peak_state_rows,
        "dropped_late_rows": totals.dropped_late_rows,
    }
