"""Batch jobs that write their results: the daily index table, its update with new events, a
single reindexed day, deduplicated events, typed events with rejects, the session flush with its ledger, and
the audit table.

Every job is safe to rerun: tables are written by replacing exactly the partitions the
run computes (dynamic partition overwrite), so a second run over the same input leaves
them unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.nested import record_to_map
from eventweave.operators.documents import DOCUMENT_COLUMNS
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.correlation import backfill_documents, messages_of
from eventweave.plans.events import deduplicated_events
from eventweave.plans.index import after_flushes, flushed_documents, index_change_feed, kept_sessions
from eventweave.session import checkpoint_df
from eventweave.sinks.index_table import BulkSender, confirmed_bulk, document_body, write_index_table
from eventweave.sources.tables import read_table

BODY_COLUMNS = ["index_name", "id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents"]


def with_bodies(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Attach each document's related event, as a field-to-text map, from the event table.

    The documents are computed on narrow columns; only the winning events' payloads are
    fetched, by a join on (partition, offset) with the deduplicated events, whose
    aggregation already partitions the large side by that key.
    """
    full = deduplicated_events(events)
    payload_type = full.schema["payload"].dataType
    bodies = full.select(F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
                         record_to_map(F.col("payload"), payload_type).alias("_event"))
    joined = docs.join(bodies, ["event_partition", "event_offset"], "left")
    return joined.withColumn("relatedEvents", F.array(F.col("_event"))).drop("_event")


def run_backfill(spark: SparkSession, base_dir: str, output: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Correlate all events and write the daily index table, partitioned by index_name,
    one document per (index_name, id). Returns the table as read back."""
    events = read_table(spark, base_dir, "process_events")
    docs = backfill_documents(messages_of(spark, base_dir, params), params).select(*DOCUMENT_COLUMNS)
    table = with_bodies(docs, events).select(*BODY_COLUMNS, "phase", "event_partition", "event_offset",
                                             "start_partition", "start_offset")
    write_index_table(table, output)
    return spark.read.parquet(output)


def run_reindex_day(spark: SparkSession, base_dir: str, output: str, day: str,
                    params: FlowParams = DEFAULT) -> DataFrame:
    """Rebuild one day's index partition in the table at ``output``; other days stay."""
    from eventweave.plans.correlation import reindex_day

    events = read_table(spark, base_dir, "process_events")
    docs = reindex_day(spark, base_dir, day, params)
    table = with_bodies(docs, events).select(*BODY_COLUMNS, "phase", "event_partition", "event_offset",
                                             "start_partition", "start_offset")
    write_index_table(table, output)
    return spark.read.parquet(output)


def run_increment(spark: SparkSession, base_dir: str, output: str, cutoff: str,
                  params: FlowParams = DEFAULT) -> DataFrame:
    """Put the documents that events read from ``cutoff`` on add or replace into the index
    table at ``output``, as ``run_backfill`` wrote it; returns the table as read back.

    Only indices with a document that the table lacks or holds otherwise are rewritten, so a
    second run writes nothing.
    """
    from eventweave.plans.correlation import correlate_increment

    stored = spark.read.parquet(output)
    changed = correlate_increment(spark, base_dir, cutoff, params).select(*DOCUMENT_COLUMNS)
    new, old = changed.alias("new"), stored.select(*DOCUMENT_COLUMNS).alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in DOCUMENT_COLUMNS if c not in ("index_name", "id")]
    keys = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("index_name", "id")]
    pending = checkpoint_df(spark, new.join(old, keys + same, "left_anti"))
    touched = [row.index_name for row in pending.select("index_name").distinct().collect()]  # one a day
    if touched:
        kept = stored.where(F.col("index_name").isin(touched)).join(pending, ["index_name", "id"], "left_anti")
        bodies = with_bodies(pending, read_table(spark, base_dir, "process_events"))
        # The partitions read are the ones overwritten, so the merge is materialised first.
        merged = kept.select(*stored.columns).unionByName(bodies.select(*stored.columns))
        write_index_table(checkpoint_df(spark, merged), output)
    return spark.read.parquet(output)


def run_dedupe(spark: SparkSession, base_dir: str, output: str) -> DataFrame:
    """Write one row per message with the full payload of its first arrival."""
    deduplicated_events(read_table(spark, base_dir, "process_events")).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_ingest(spark: SparkSession, base_dir: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Decode the topic into ``events`` and ``rejects`` tables under ``output``; every
    message lands in exactly one of them. The decode runs once: its result is
    checkpointed to the shared folder before both writes."""
    from eventweave.plans.ingest import _decoded, rejects, typed_events

    decoded = checkpoint_df(spark, _decoded(spark, base_dir))
    typed_events(decoded).write.mode("overwrite").parquet(os.path.join(output, "events"))
    rejects(decoded).write.mode("overwrite").parquet(os.path.join(output, "rejects"))
    return spark.read.parquet(os.path.join(output, "events")), spark.read.parquet(os.path.join(output, "rejects"))


def run_flush(spark: SparkSession, base_dir: str, output: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Flush all buffered passes into the index table, skipping keys the ledger marks,
    then add a mark for every written (batch_id, id); returns the index as readers see it.

    Documents are appended with their flush order and readers keep the last one of each
    id, so a flush never touches what earlier ones stored. A rerun writes nothing twice:
    its sessions are marked. One that failed before marking writes the same documents
    again, which readers reduce.
    """
    from eventweave.streaming.sinks import path_exists

    ledger_path, index_path = os.path.join(output, "ledger"), os.path.join(output, "index")
    ledger = read_table(spark, base_dir, "processed_keys")
    if path_exists(spark, ledger_path):
        ledger = ledger.unionByName(spark.read.parquet(ledger_path))
    kept = checkpoint_df(spark, kept_sessions(read_table(spark, base_dir, "session_buffer"), ledger))
    documents = flushed_documents(kept, params)
    documents.write.mode("append").partitionBy("index_name").parquet(index_path)
    marks = kept.select("batch_id", "id").distinct().withColumn("marked_at", F.current_timestamp())
    marks.write.mode("append").parquet(ledger_path)
    return after_flushes(spark.read.schema(documents.schema).parquet(index_path))


def run_audit(spark: SparkSession, base_dir: str, output: str) -> int:
    """Append the key and position of every consumed row to the audit table; returns the
    number of rows appended."""
    from eventweave.sources.topic import audit_rows

    from pyspark.sql import Observation

    observation = Observation("audit")
    rows = audit_rows(read_table(spark, base_dir, "topic_messages"))
    rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(output)
    return int(observation.get["rows"])


def run_deliveries(spark: SparkSession, base_dir: str, output: str, make_sender: Callable[[], BulkSender],
                   **options) -> int:
    """Send every change of the stored documents that the ledger at ``output`` doesn't list as
    confirmed, then list what the search engine confirmed; returns how many changes remain.

    Only confirmed changes are listed, so a stopped or partly failed run is resumed with the
    rest. Several changes of a document may be due at once: their versions make the engine
    keep the latest in whatever order they arrive.
    """
    from eventweave.streaming.sinks import path_exists

    key = ["index_name", "id", "version"]
    changes = index_change_feed(spark, base_dir)
    if path_exists(spark, output):
        changes = changes.join(spark.read.parquet(output).select(*key), key, "left_anti")
    answers = checkpoint_df(spark, confirmed_bulk(document_body(changes), make_sender, **options))
    answers.where("confirmed").select(*key).write.mode("append").parquet(output)
    return answers.where("not confirmed").count()
