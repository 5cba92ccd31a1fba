"""Jobs over the daily indices: current documents, merges, upserts, bulk bodies and the
ledger-guarded flush of buffered sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.functions.timeutil import index_name, utc_hour
from eventweave.operators.sessions import merge_ordered
from eventweave.params import DEFAULT, FlowParams
from eventweave.sinks.index_table import bulk_bodies, latest_by_version, upsert
from eventweave.sources.tables import read_table

DOC_FIELDS = ["write_id", "write_time", "latestUpdateTimestamp", "startEventAdded", "relatedEvents"]


def latest_documents_df(writes: DataFrame) -> DataFrame:
    """Per (index_name, id), the whole document of the last write by (write_time, write_id)."""
    return latest_by_version(writes, ["index_name", "id"], ["write_time", "write_id"], DOC_FIELDS)


def latest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a reader of the daily indices sees: the last write per index and id."""
    out = latest_documents_df(read_table(spark, base_dir, "index_writes"))
    return out.select("index_name", "id", *DOC_FIELDS)


def merge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All writes of each document folded in write order instead of replaced."""
    writes = read_table(spark, base_dir, "index_writes")
    merged = merge_ordered(writes, ["index_name", "id"], ["write_time", "write_id"])
    return merged.select("index_name", "id", "n_writes", "latestUpdateTimestamp", "startEventAdded",
                         "relatedEvents", F.size("relatedEvents").cast("bigint").alias("n_events"))


def index_upsert(spark: SparkSession, base_dir: str, cutoff: str = "2026-02-16T00:00:00Z") -> DataFrame:
    """The index table after upserting the writes from ``cutoff`` on into the table the
    earlier writes built; the later version of each document wins whole."""
    writes = read_table(spark, base_dir, "index_writes")
    at = F.to_timestamp(F.lit(cutoff))
    existing = latest_documents_df(writes.where(F.col("write_time") < at))
    batch = writes.where(F.col("write_time") >= at)
    merged = upsert(existing, batch, ["index_name", "id"], ["write_time", "write_id"], DOC_FIELDS)
    return merged.select("index_name", "id", "write_id", "write_time", "latestUpdateTimestamp", "startEventAdded",
                         F.size("relatedEvents").alias("n_events"), "from_batch")


def render_index_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current document as the body and external version of a bulk index request."""
    current = latest_documents_df(read_table(spark, base_dir, "index_writes"))
    return bulk_bodies(current)


def kept_sessions(buffer: DataFrame, ledger: DataFrame) -> DataFrame:
    """Buffered sessions whose (batch_id, id) the ledger does not mark; marks of other
    passes do not count, and repeated buffer rows stay."""
    marks = ledger.select("batch_id", "id")
    return buffer.join(marks, ["batch_id", "id"], "left_anti")


def skip_processed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buffered sessions a flush still has to write."""
    kept = kept_sessions(read_table(spark, base_dir, "session_buffer"), read_table(spark, base_dir, "processed_keys"))
    return kept.select("batch_id", "id", "session_start", "session_end",
                       F.size("relatedEvents").alias("n_events"), "startEventAdded")


def flushed_index(kept: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Index state after writing sessions pass by pass: per (index_name, id) the session
    greatest in (batch_id, session_end, session_start)."""
    docs = kept.select(index_name(params.index_prefix, F.col("session_end")).alias("index_name"), "id", "batch_id",
                       "session_start", "session_end", F.size("relatedEvents").alias("n_events"),
                       "startEventAdded", "latestUpdateTimestamp")
    order = ["batch_id", "session_end", "session_start", "n_events", "startEventAdded", "latestUpdateTimestamp"]
    last = docs.groupBy("index_name", "id").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
    columns = ["batch_id", "session_start", "session_end", "n_events", "startEventAdded", "latestUpdateTimestamp"]
    return last.select("index_name", "id", *[F.col("_w").getField(c).alias(c) for c in columns])


def flush_buffer_to_index(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """What readers see after every buffered pass is flushed under the ledger."""
    kept = kept_sessions(read_table(spark, base_dir, "session_buffer"), read_table(spark, base_dir, "processed_keys"))
    return flushed_index(kept, params)


FLUSH_ORDER = ["batch_id", "session_end", "session_start"]
FLUSHED_FIELDS = [*FLUSH_ORDER, "latestUpdateTimestamp", "startEventAdded", "relatedEvents"]


def flushed_documents(kept: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Buffered sessions as whole documents of their daily index, with the flush order."""
    return kept.select(index_name(params.index_prefix, F.col("session_end")).alias("index_name"), "id", *FLUSHED_FIELDS)


def after_flushes(documents: DataFrame) -> DataFrame:
    """Per (index_name, id) the whole document of the last flush. Documents stored before
    any flush have a null ``batch_id`` and stay where no flush wrote their id."""
    return latest_by_version(documents, ["index_name", "id"], FLUSH_ORDER, FLUSHED_FIELDS)


def flush_into_stored_index(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """The stored daily indices after flushing the buffered sessions into them: flushed
    documents replace those with their id, all others stay, each with its event list."""
    stored = latest_documents_df(read_table(spark, base_dir, "index_writes")).select(
        "index_name", "id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents")
    kept = kept_sessions(read_table(spark, base_dir, "session_buffer"), read_table(spark, base_dir, "processed_keys"))
    both = flushed_documents(kept, params).unionByName(stored, allowMissingColumns=True)
    return after_flushes(both).select("index_name", "id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents",
                                      "batch_id")


def changed_in_runs(writes: DataFrame) -> DataFrame:
    """The documents to send to a search engine after each UTC hour of writes: per hour and
    document its last write, with the version that the run before it sent.

    The reduction to one row an hour comes first, so even a document written all the time has
    few rows to put in order.
    """
    last = latest_by_version(writes.withColumn("run_start", utc_hour(F.col("write_time"))),
                             ["run_start", "index_name", "id"], ["write_time", "write_id"], DOC_FIELDS)
    runs = Window.partitionBy("index_name", "id").orderBy("run_start")
    sent = last.withColumn("version", F.unix_millis("write_time"))
    return sent.withColumn("replaced_version", F.lag("version").over(runs)).select(
        "run_start", "index_name", "id", "write_id", "version", "replaced_version", "latestUpdateTimestamp",
        "startEventAdded", "relatedEvents")


def index_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What hourly deliveries to the search engine send of the stored writes."""
    return changed_in_runs(read_table(spark, base_dir, "index_writes"))


def index_drift(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Documents on which the stored indices and the event history disagree: missing from
    the indices, unexpected there, or stale (another payload timestamp)."""
    from eventweave.plans.correlation import correlate_backfill

    expected = correlate_backfill(spark, base_dir, params).select(
        "index_name", "id", F.col("latestUpdateTimestamp").alias("expected_timestamp"), F.lit(True).alias("_expected"))
    stored = latest_documents_df(read_table(spark, base_dir, "index_writes")).select(
        "index_name", "id", F.col("latestUpdateTimestamp").alias("stored_timestamp"), F.lit(True).alias("_stored"))
    status = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_expected").isNull(), "unexpected")
              .when(~F.col("expected_timestamp").eqNullSafe(F.col("stored_timestamp")), "stale"))
    return (expected.join(stored, ["index_name", "id"], "full").withColumn("status", status)
            .where(F.col("status").isNotNull()).select("index_name", "id", "status", "expected_timestamp", "stored_timestamp"))
