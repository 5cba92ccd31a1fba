"""Structured Streaming versions of the correlation flow.

All jobs take a streaming DataFrame of events (or raw messages), a folder for their
output and a folder for their checkpoint, and run with the same operators as the batch
jobs. One watermark on event_time is set before the split, so rare starts do not stall
state eviction. Stream-stream joins and session windows run in append mode;
last-write-wins is applied by the idempotent batch sinks and their readers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave.functions.nested import record_to_map
from eventweave.operators.correlate import correlate
from eventweave.operators.documents import (
    DOCUMENT_COLUMNS,
    final_documents,
    joined_writes,
    last_write,
    order_columns,
    start_writes,
)
from eventweave.operators.messages import payload_type, with_lookups, with_start_flag
from eventweave.operators.sessions import position_text
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.index import DOC_FIELDS, after_flushes, flushed_documents, kept_sessions
from eventweave.session import kept
from eventweave.sinks.index_table import upsert_index_table
from eventweave.streaming.deliveries import first_deliveries
from eventweave.streaming.sinks import (
    batch_path,
    path_exists,
    progress_summary,
    read_batches,
    run_available,
    write_batch,
)

PAIR_KEY = ["other_partition", "other_offset", "start_partition", "start_offset"]
PAIR_COLUMNS = ["id", "other_partition", "other_offset", "start_partition", "start_offset",
                "other_time", "start_time", "other_first"]


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and progress, and what it reported."""

    output: str
    checkpoint: str
    #: The queries started for this run; one with a processing-time trigger keeps running
    #: until its ``stop()``.
    queries: list[StreamingQuery] = field(default_factory=list)
    spark: SparkSession | None = None

    @property
    def query(self) -> StreamingQuery:
        return self.queries[-1]

    @property
    def progress(self) -> dict:
        """Totals of the last query so far (see ``streaming.sinks.progress_summary``)."""
        return progress_summary(self.spark, self.query)

    @property
    def dropped_late_rows(self) -> int:
        """Rows dropped as too late by all queries of this run."""
        return sum(progress_summary(self.spark, query)["dropped_late_rows"] for query in self.queries)

    def record(self, query: StreamingQuery) -> StreamingQuery:
        """Keep a started query."""
        self.spark = SparkSession.active()
        self.queries.append(query)
        return query


def prepare(events: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Watermarked events with lookups and the start flag, before the split."""
    marked = events.withWatermark("event_time", params.watermark_delay)
    looked = with_lookups(marked).select("partition", "offset", "arrival_time", "event_time", "id", "name",
                                         "payload_ts")
    return with_start_flag(looked, params)


def stream_pairs(events: DataFrame, run: StreamRun, params: FlowParams = DEFAULT) -> StreamRun:
    """Run the window join incrementally; each batch's pairs go to its own folder.

    Join state is released once the watermark passes an entry's time by the window.
    """
    pairs = correlate(prepare(events, params), params).select(*PAIR_COLUMNS)
    run.record(run_available(pairs, run.checkpoint, lambda df, bid: write_batch(df, run.output, bid)))
    return run


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """All pairs a stream emitted; a message delivered again may repeat pairs, kept once."""
    return read_batches(spark, output).dropDuplicates(PAIR_KEY).select(*PAIR_COLUMNS)


def stream_documents(events: DataFrame, run: StreamRun, params: FlowParams = DEFAULT) -> StreamRun:
    """The whole flow as a stream: start documents straight from the stream (no state, so
    late starts are still written) and joined documents from the window join. Each batch
    keeps its last write per (index_name, id) in its own folder."""
    prepared = prepare(events, params)
    writes = start_writes(prepared, params).unionByName(joined_writes(correlate(prepared, params), params))
    order = order_columns()
    payload = ["latestUpdateTimestamp", "startEventAdded", "event_partition", "event_offset",
               "start_partition", "start_offset"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(last_write(batch, ["index_name", "id"], order, payload), run.output, batch_id)

    run.record(run_available(writes, run.checkpoint, sink))
    return run


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """Index state after all batches: per (index_name, id) the greatest write order, so a
    late batch never replaces a newer document."""
    return final_documents(read_batches(spark, output).drop("batch")).select(*DOCUMENT_COLUMNS)


def stream_start_documents(events: DataFrame, run: StreamRun, params: FlowParams = DEFAULT) -> StreamRun:
    """Start documents written straight from the stream, with no state."""
    starts = start_writes(prepare(events, params), params).select(
        "event_partition", "event_offset", "index_name", "id", "latestUpdateTimestamp", "startEventAdded",
        F.lit(1).alias("n_events"))
    run.record(run_available(starts, run.checkpoint, lambda df, bid: write_batch(df, run.output, bid)))
    return run


def read_start_documents(spark: SparkSession, output: str) -> DataFrame:
    """One row per start message, however often it was delivered."""
    return read_batches(spark, output).drop("batch").dropDuplicates(["event_partition", "event_offset"])


def stream_sessions(events: DataFrame, run: StreamRun, params: FlowParams = DEFAULT) -> StreamRun:
    """Session documents kept in checkpointed session-window state and appended once the
    watermark closes them; each session is emitted once."""
    prepared = prepare(events, params).where(F.col("id").isNotNull())
    unique = prepared.dropDuplicatesWithinWatermark(["partition", "offset"])
    pos = F.struct("event_time", "partition", "offset")
    gap = f"{params.session_gap_ms} milliseconds"
    sessions = unique.groupBy("id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.count_if("is_start").alias("n_starts"),
        F.min(pos).alias("_first"), F.max(F.struct(pos.alias("p"), F.col("payload_ts").alias("v"))).alias("_last"))
    out = sessions.select(
        "id", "session_start", "session_end", "n_events", "n_starts",
        (F.col("n_starts") > 0).alias("startEventAdded"), F.col("_last.v").alias("latestUpdateTimestamp"),
        position_text(F.col("_first.partition"), F.col("_first.offset")).alias("first_event"),
        position_text(F.col("_last.p.partition"), F.col("_last.p.offset")).alias("last_event"))
    run.record(run_available(out, run.checkpoint, sink_path=run.output))
    return run


def stream_audit(messages: DataFrame, run: StreamRun) -> StreamRun:
    """Append every consumed message's key and position to an audit table, exactly once
    across restarts; per-batch row counts are reported as observed metrics."""
    from eventweave.sources.topic import audit_rows

    rows = audit_rows(messages).observe("audit_rows", F.count(F.lit(1)).alias("rows"))
    run.record(run_available(rows, run.checkpoint, sink_path=run.output))
    return run


def stream_ingest(messages: DataFrame, writer_schemas: DataFrame, run: StreamRun) -> StreamRun:
    """Decode the topic continuously into typed events and rejects folders."""
    from eventweave.plans.ingest import decoded_messages, rejects, typed_events
    from eventweave.sources.avro import Registry

    registry = Registry.from_table(writer_schemas)
    decoded = decoded_messages(messages.withColumnRenamed("timestamp", "timestamp_msg"), writer_schemas, registry)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch(typed_events(batch), os.path.join(run.output, "events"), batch_id)
        write_batch(rejects(batch), os.path.join(run.output, "rejects"), batch_id)
        batch.unpersist()

    run.record(run_available(decoded, run.checkpoint, sink))
    return run


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Typed events and rejects, one row per message however often it was delivered."""
    events = read_batches(spark, os.path.join(output, "events")).drop("batch").dropDuplicates(["partition", "offset"])
    bad = read_batches(spark, os.path.join(output, "rejects")).drop("batch").dropDuplicates(["partition", "offset"])
    return events, bad


def stream_upsert(writes: DataFrame, run: StreamRun) -> StreamRun:
    """Merge each batch of document writes into the index table: per (index_name, id) the
    higher version (write_time, write_id) wins, so late batches cannot regress a document
    and replays change nothing. Only the indices a batch touches are rewritten."""
    spark = writes.sparkSession
    table = os.path.join(run.output, "table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        exists = path_exists(spark, table)
        upsert_index_table(spark, table, batch.select("index_name", "id", *DOC_FIELDS), ["index_name", "id"],
                           ["write_time", "write_id"], ["index_name", "id", *DOC_FIELDS], exists)

    run.record(run_available(writes, run.checkpoint, sink))
    return run


def flush_sessions_batch(batch: DataFrame, batch_id: int, output: str, params: FlowParams = DEFAULT) -> None:
    """One flush pass: every session of this pass is written and forgotten, keys the
    ledger marks for this pass are skipped, and written keys are marked afterwards.

    An error fails the batch; Spark retries it with the same batch id, and the ledger
    keeps the retry from writing a session twice.
    """
    from eventweave.operators.sessions import sessionize, sort_by_key

    spark = batch.sparkSession
    keyed = batch.where(F.col("id").isNotNull()).dropDuplicates(["partition", "offset"])
    position = F.struct("event_time", "partition", "offset")
    measures = {
        "n_starts": (F.count_if("is_start"), "sum"),
        "_last": (F.max(F.struct(position.alias("p"), F.col("payload_ts").alias("v"))), "max"),
        "_events": (F.collect_list(F.struct(position.alias("_k"), F.col("fields").alias("_v"))), "concat"),
    }
    sessions = sessionize(keyed, ["id"], "event_time", params.session_gap_ms, measures).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "id", "session_start", "session_end",
        F.col("_last.v").alias("latestUpdateTimestamp"), (F.col("n_starts") > 0).alias("startEventAdded"),
        F.transform(sort_by_key(F.col("_events")), lambda e: e.getField("_v")).alias("relatedEvents"))
    ledger_root = os.path.join(output, "ledger")
    index_root = os.path.join(output, "index")
    marks = _read_or_empty(spark, ledger_root, "batch_id bigint, id string, marked_at timestamp")
    pending = kept_sessions(sessions, marks.where(F.col("batch_id") == F.lit(batch_id)))
    # Appended, not replaced: a retried pass writes only what the ledger has not marked,
    # and readers keep the last write per document.
    with kept() as keep:
        written = keep(pending)
        flushed_documents(written, params).write.mode("append").parquet(batch_path(index_root, batch_id))
        written.select("batch_id", "id").distinct().withColumn("marked_at", F.current_timestamp()).write.mode(
            "append").parquet(ledger_root)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def flush_input(events: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Events as a flush pass reads them: lookups, the start flag, and the event's fields."""
    looked = with_lookups(events).withColumn("fields", record_to_map(F.col("payload"), payload_type(events)))
    return with_start_flag(looked.select("partition", "offset", "arrival_time", "event_time", "id", "name", "payload_ts",
                                         "fields"), params)


def stream_session_flush(events: DataFrame, run: StreamRun, params: FlowParams = DEFAULT,
                         every: str | None = "30 seconds") -> StreamRun:
    """Every ``every`` of processing time, flush the sessions of the events first read in that
    pass; a message delivered again in a later one changes nothing. With ``every`` None the
    stream runs over what is available and stops."""
    looked = first_deliveries(flush_input(events, params))
    run.record(run_available(looked, run.checkpoint,
                             lambda df, bid: flush_sessions_batch(df, bid, run.output, params), processing_time=every))
    return run


def read_flushed_documents(spark: SparkSession, output: str) -> DataFrame:
    """Whole documents after all flush passes: per (index_name, id) the latest pass's session,
    with its events in the order of their positions."""
    return after_flushes(read_batches(spark, os.path.join(output, "index")).drop("batch"))


def read_flushed_index(spark: SparkSession, output: str) -> DataFrame:
    """The documents after all flush passes, with the number of their events."""
    return read_flushed_documents(spark, output).select(
        "index_name", "id", "batch_id", "session_start", "session_end", F.size("relatedEvents").alias("n_events"),
        "startEventAdded", "latestUpdateTimestamp")


def live_documents(messages: DataFrame, writer_schemas: DataFrame, run: StreamRun, params: FlowParams = DEFAULT,
                   processing_time: str | None = None) -> StreamRun:
    """The always-on service: decode the topic, correlate with the window join and write
    documents to indices named by the wall-clock date at write time.

    The join reads the decoded stream on three branches (start writes and both join
    sides), and a stream decodes each branch's read again. Where decoding dominates, run
    it once instead: ``stream_ingest`` writes the typed events, and ``live_correlate``
    runs over a file stream of that table.
    """
    from eventweave.plans.ingest import decoded_messages, typed_events
    from eventweave.sources.avro import Registry

    registry = Registry.from_table(writer_schemas)
    decoded = decoded_messages(messages.withColumnRenamed("timestamp", "timestamp_msg"), writer_schemas, registry)
    return live_correlate(typed_events(decoded), run, params, processing_time)


def live_correlate(typed: DataFrame, run: StreamRun, params: FlowParams = DEFAULT,
                   processing_time: str | None = None) -> StreamRun:
    """The correlation half of the live service over a stream of typed events (the
    columns ``stream_ingest`` writes). Repeated deliveries only repeat writes, which the
    last-write-wins reader absorbs.

    The write time is taken in the streaming plan, not in the sink, so a batch retried
    after midnight keeps its index.
    """
    from eventweave.functions.timeutil import index_name, truncate_ms
    from eventweave.operators.messages import is_start

    events = typed.select(
        "partition", "offset", truncate_ms(F.col("event_time")).alias("event_time"), F.col("bpiId").alias("id"),
        "name", F.col("timestamp").alias("payload_ts"))
    events = events.withColumn("is_start", is_start(F.col("id"), F.col("name"), params))
    events = events.withWatermark("event_time", params.watermark_delay)
    writes = start_writes(events, params).unionByName(joined_writes(correlate(events, params), params))
    writes = writes.withColumn("write_time", F.current_timestamp()).withColumn(
        "index_name", index_name(params.index_prefix, F.col("write_time")))
    order = ["write_time", *order_columns()]
    payload = ["latestUpdateTimestamp", "startEventAdded", "event_partition", "event_offset",
               "start_partition", "start_offset"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(last_write(batch, ["index_name", "id"], order, payload), run.output, batch_id)

    run.record(run_available(writes, run.checkpoint, sink, processing_time=processing_time))
    return run


def read_live_documents(spark: SparkSession, output: str) -> DataFrame:
    """Index state of the live service: per (index_name, id) the last write."""
    order = ["write_time", *order_columns()]
    payload = ["latestUpdateTimestamp", "startEventAdded", "event_partition", "event_offset",
               "start_partition", "start_offset"]
    docs = last_write(read_batches(spark, output).drop("batch"), ["index_name", "id"], order, payload)
    return docs.select(*DOCUMENT_COLUMNS, "write_time")
