"""Streaming jobs over stored tables: a table is read to its end as a stream, in its order of
arrival, and the job's final state is returned.

This is how a history is put through a streaming job, for a first fill or to compare it with
the batch jobs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave.session import run_dir
from eventweave.sources.tables import read_table
from eventweave.streaming import flow, indexer

#: Ranges that a table is laid out as; a stream reads one in each batch. There are more if one
#: had over ``BATCH_ROWS`` rows, since a stream's state holds about two batches.
FILES = 8
BATCH_ROWS = 3_000_000
#: Rows that one task sorts and writes; a larger range is kept in several files.
FILE_ROWS = 250_000


def lay_out(table: DataFrame, folder: str, order: Sequence[str], files: int = FILES) -> None:
    """Write a table as files that a file stream reads in ``order``: each holds one range of
    it, and their modification times, which the stream goes by, rise from file to file."""
    spark = table.sparkSession
    table.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    parts = sorted((f for f in system.listStatus(path) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    latest = max((f.getModificationTime() for f in parts), default=0)
    for i, part in enumerate(parts):
        system.setTimes(part.getPath(), latest - 1000 * (len(parts) - i), -1)


def as_stream(table: DataFrame, root: str, order: Sequence[str], files: int = FILES) -> DataFrame:
    """The table's rows as a stream, one range of ``order`` in each batch."""
    folder = os.path.join(root, "source")
    rows = table.count()
    batches = max(files, math.ceil(rows / BATCH_ROWS))
    at_once = max(1, math.ceil(rows / batches / FILE_ROWS))
    lay_out(table, folder, order, batches * at_once)
    return table.sparkSession.readStream.schema(table.schema).option("maxFilesPerTrigger", at_once).parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in no more partitions than the cluster
    works on at once, or a full batch has files.

    In every batch each partition writes files of its own for each part of the state, which
    takes longer than the rows do if there are many partitions with few rows.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    enough = max(spark.sparkContext.defaultParallelism, BATCH_ROWS // FILE_ROWS)
    spark.conf.set(setting, str(min(int(usual), enough)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def new_run(spark: SparkSession, job: str) -> tuple[str, flow.StreamRun]:
    """A new folder for one run of a job, and where it keeps output and progress."""
    root = run_dir(spark, job)
    return root, flow.StreamRun(os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def _events(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    return as_stream(read_table(spark, base_dir, "process_events"), root, ["arrival_time", "partition", "offset"])


def _messages(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    return as_stream(read_table(spark, base_dir, "topic_messages"), root, ["timestamp", "partition", "offset"])


def stream_topic_to_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic streamed into a stored index: the documents it ends with, each with its
    whole event."""
    root, run = new_run(spark, "stream_topic_to_index")
    messages = as_stream(read_table(spark, base_dir, "topic_messages"), root, ["timestamp", "partition", "offset"], files=4)
    indexer.stream_index(messages, lambda: read_table(spark, base_dir, "writer_schemas"),
                         run.output, run.checkpoint)
    return indexer.read_index(spark, run.output)


def stream_correlate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of the windowed join, found incrementally."""
    root, run = new_run(spark, "stream_correlate")
    events = _events(spark, base_dir, root)
    with state_partitions(spark):
        flow.stream_pairs(events, run)
    return flow.read_pairs(spark, run.output)


def correlate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start and joined documents, last write wins."""
    root, run = new_run(spark, "correlate_stream")
    events = _events(spark, base_dir, root)
    with state_partitions(spark):
        flow.stream_documents(events, run)
    return flow.read_documents(spark, run.output)


def stream_start_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A document for every start, written without any state."""
    root, run = new_run(spark, "stream_start_documents")
    flow.stream_start_documents(_events(spark, base_dir, root), run)
    return flow.read_start_documents(spark, run.output)


def stream_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key and position of every consumed message."""
    root, run = new_run(spark, "stream_audit")
    flow.stream_audit(_messages(spark, base_dir, root), run)
    return spark.read.parquet(run.output)


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic decoded continuously into typed events."""
    root, run = new_run(spark, "stream_ingest")
    flow.stream_ingest(_messages(spark, base_dir, root), read_table(spark, base_dir, "writer_schemas"), run)
    return flow.read_ingested(spark, run.output)[0]


def stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document writes arriving in any order, merged into one index table."""
    root, run = new_run(spark, "stream_upsert")
    writes = read_table(spark, base_dir, "index_writes").withColumn("_order", F.xxhash64("write_id"))
    flow.stream_upsert(as_stream(writes, root, ["_order"]).drop("_order"), run)
    table = spark.read.parquet(os.path.join(run.output, "table"))
    return table.select("index_name", "id", "write_id", "write_time", "latestUpdateTimestamp", "startEventAdded",
                        F.size("relatedEvents").alias("n_events"))


def live_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """The always-on service, with indices named by the date of writing."""
    root, run = new_run(spark, "live_service")
    messages = _messages(spark, base_dir, root)
    with state_partitions(spark):
        flow.live_documents(messages, read_table(spark, base_dir, "writer_schemas"), run)
    return flow.read_live_documents(spark, run.output)


def _scans(query: StreamingQuery) -> int:
    """How often each batch of a query reads its source."""
    plan = query._jsq.streamingQuery().logicalPlan()
    return plan.collectLeaves().size()


def stream_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the streaming jobs get through the whole event history: rows, batches, the seconds
    spent on them and the most rows held in state."""
    jobs = {"correlate_stream": flow.stream_documents, "stream_correlate": flow.stream_pairs,
            "stream_sessions": flow.stream_sessions, "stream_start_documents": flow.stream_start_documents}
    events = _events(spark, base_dir, run_dir(spark, "stream_progress"))
    rows = []
    for name, job in jobs.items():
        _, run = new_run(spark, name)
        with state_partitions(spark):
            job(events, run)
        done = run.progress
        rows.append((name, done["rows_read"] // _scans(run.query), done["batches_with_rows"], done["busy_seconds"],
                     done["peak_state_rows"]))
    return spark.createDataFrame(rows, "job string, n_rows long, n_batches long, busy_seconds double, peak_state_rows long")
