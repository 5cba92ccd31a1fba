"""Batch jobs of the correlation flow over the decoded event table.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame;
the flow is: read events, look up id/name/timestamp, keep one row per message, split
starts from others, join them within the window, turn starts and pairs into document
writes, and keep the last write per daily index and id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.timeutil import index_name
from eventweave.operators.correlate import correlate
from eventweave.operators.documents import (
    DOCUMENT_COLUMNS,
    WRITE_COLUMNS,
    document_writes,
    final_documents,
    joined_writes,
    latest_starts,
    last_write,
    start_writes,
)
from eventweave.operators.increment import affected_documents, broadcast_if_small, deciding_messages, first_arrivals
from eventweave.operators.messages import looked_up, message_table, message_table_of
from eventweave.params import DEFAULT, FlowParams
from eventweave.session import checkpoint_df
from eventweave.sources.tables import read_table

PAIR_COLUMNS = ["id", "other_partition", "other_offset", "start_partition", "start_offset",
                "other_time", "start_time", "other_first"]


def messages_of(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """One row per message of process_events with its lookups and start flag."""
    return message_table(read_table(spark, base_dir, "process_events"), params)


def correlate_events_df(messages: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    return correlate(messages, params).select(*PAIR_COLUMNS)


def correlate_events(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Every (other, start) pair of the same process within the window, either way."""
    return correlate_events_df(messages_of(spark, base_dir, params), params)


def start_documents(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """One document per start message, written at once, holding just that start."""
    w = start_writes(messages_of(spark, base_dir, params), params)
    return w.select("event_partition", "event_offset", "index_name", "id", "latestUpdateTimestamp",
                    "startEventAdded", F.lit(1).alias("n_events"))


def joined_documents(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """One document per correlated pair: the non-start event under the start's id."""
    pairs = correlate(messages_of(spark, base_dir, params), params)
    w = joined_writes(pairs, params)
    return w.select(F.col("event_partition").alias("other_partition"),
                    F.col("event_offset").alias("other_offset"),
                    "start_partition", "start_offset", "index_name", "id", "latestUpdateTimestamp",
                    "startEventAdded", F.lit(1).alias("n_events"))


def writes_of(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """All document writes with their order columns."""
    messages = messages_of(spark, base_dir, params)
    return document_writes(messages, correlate(messages, params), params)


def document_writes_query(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Start and joined documents as one stream of writes, duplicates kept."""
    return writes_of(spark, base_dir, params).select(*WRITE_COLUMNS)


def backfill_documents(messages: DataFrame, params: FlowParams = DEFAULT, extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """Final documents of the flow over a message table (with order columns).

    Only starts that can make a last write are joined, so the pairs grow with the events and
    not with events times starts.
    """
    starts = latest_starts(messages, extra_pos)
    pairs = correlate(messages, params, extra_pos=extra_pos, starts=starts)
    return final_documents(document_writes(starts, pairs, params, extra_pos), extra_pos)


def correlate_backfill(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """The whole flow in batch: per (index_name, id), the document of the last write."""
    return backfill_documents(messages_of(spark, base_dir, params), params).select(*DOCUMENT_COLUMNS)


def reindex_day_df(messages: DataFrame, day: str, params: FlowParams = DEFAULT) -> DataFrame:
    """The documents a full backfill holds in the index of one UTC day.

    Only events within one window of that day can write to it or pair with such a writer,
    so the input is cut to the day widened by two windows before the join; with a
    date-partitioned source this prunes the scan to three days.
    """
    margin = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(2 * params.window_ms / 1000.0).cast("decimal(18,6)"))
    lo = F.to_timestamp(F.lit(f"{day}T00:00:00Z"))
    hi = F.to_timestamp(F.lit(f"{day}T00:00:00Z")) + F.make_dt_interval(F.lit(1))
    near = messages.where((F.col("event_time") >= lo - margin) & (F.col("event_time") < hi + margin))
    docs = backfill_documents(near, params)
    return docs.where(F.col("index_name") == F.lit(params.index_prefix + day)).select(*DOCUMENT_COLUMNS)


def reindex_day(spark: SparkSession, base_dir: str, day: str = "2026-02-10", params: FlowParams = DEFAULT) -> DataFrame:
    """Rebuild one daily index from the event history, exactly as a full backfill would."""
    events = read_table(spark, base_dir, "process_events")
    lo = F.to_timestamp(F.lit(f"{day}T00:00:00Z")) - F.make_dt_interval(F.lit(1))
    hi = F.to_timestamp(F.lit(f"{day}T00:00:00Z")) + F.make_dt_interval(F.lit(2))
    # A coarse filter on the raw column reaches the Parquet scan; the exact cut follows.
    near = looked_up(events.where((F.col("event_time") >= lo) & (F.col("event_time") < hi)))
    messages = checkpoint_df(spark, message_table_of(near, params))
    return reindex_day_df(first_arrivals(messages, events), day, params)


def correlate_processing_clock(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """The flow routed by the processing clock: a write's time is when its trigger was read.

    A message's read position is (earliest arrival_time, partition, offset); a joined
    document's trigger is the later of its two events by read position.
    """
    messages = messages_of(spark, base_dir, params)
    starts = messages.where(F.col("is_start")).select(
        F.lit(0).alias("phase"),
        F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
        F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
        "id", F.lit(None).cast("string").alias("latestUpdateTimestamp"),
        F.col("arrival_time").alias("trigger_time"),
        F.col("partition").alias("trigger_partition"), F.col("offset").alias("trigger_offset"),
        F.col("arrival_time").alias("partner_time"),
        F.col("partition").alias("partner_partition"), F.col("offset").alias("partner_offset"),
    )
    pairs = correlate(messages, params, carry=("payload_ts", "arrival_time"))
    other_pos = F.struct(F.col("other_arrival_time").alias("t"), F.col("other_partition").alias("p"),
                         F.col("other_offset").alias("o"))
    start_pos = F.struct(F.col("start_arrival_time").alias("t"), F.col("start_partition").alias("p"),
                         F.col("start_offset").alias("o"))
    later = other_pos > start_pos
    joined = pairs.select(
        F.lit(1).alias("phase"),
        F.col("other_partition").alias("event_partition"), F.col("other_offset").alias("event_offset"),
        "start_partition", "start_offset", "id",
        F.col("other_payload_ts").alias("latestUpdateTimestamp"),
        F.when(later, other_pos).otherwise(start_pos).alias("_t"),
        F.when(later, start_pos).otherwise(other_pos).alias("_p"),
    ).select(
        "phase", "event_partition", "event_offset", "start_partition", "start_offset", "id",
        "latestUpdateTimestamp",
        F.col("_t.t").alias("trigger_time"), F.col("_t.p").alias("trigger_partition"),
        F.col("_t.o").alias("trigger_offset"),
        F.col("_p.t").alias("partner_time"), F.col("_p.p").alias("partner_partition"),
        F.col("_p.o").alias("partner_offset"),
    )
    writes = starts.unionByName(joined).withColumn("index_name", index_name(params.index_prefix, F.col("trigger_time")))
    order = ["trigger_time", "trigger_partition", "trigger_offset", "phase",
             "partner_time", "partner_partition", "partner_offset"]
    payload = ["latestUpdateTimestamp", "event_partition", "event_offset", "start_partition", "start_offset"]
    last = last_write(writes, ["index_name", "id"], order, payload)
    return last.select("index_name", "id", "latestUpdateTimestamp", F.lit(False).alias("startEventAdded"),
                       "phase", "event_partition", "event_offset", "start_partition", "start_offset",
                       F.col("trigger_time").alias("write_time"))


def backfill_index_table(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Run the backfill into a new daily index table under the shared folder and read the
    table back: one document per (index_name, id) with its body (id,
    latestUpdateTimestamp, startEventAdded, relatedEvents) and where it came from."""
    from eventweave.plans.jobs import run_backfill
    from eventweave.session import run_dir

    return run_backfill(spark, base_dir, run_dir(spark, "backfill_index_table"), params)


def changed_documents(events: DataFrame, cutoff: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Final documents that rows of ``events`` read from ``cutoff`` on add (``change`` is new)
    or replace (replaced), late events for old days included.

    The new rows give the processes and days they can touch. Only the messages that decide
    those documents are looked up and joined, once without and once with the new ones.
    """
    earlier = F.col("arrival_time") < F.to_timestamp(F.lit(cutoff))
    fresh = checkpoint_df(events.sparkSession, message_table(events.where(~earlier), params).drop("payload_ts", "name"))
    key = ["partition", "offset"]
    known = events.where(earlier).select(*key).join(broadcast_if_small(fresh.select(*key)), key, "left_semi")
    affected = checkpoint_df(events.sparkSession, affected_documents(fresh.join(known, key, "left_anti"), params))
    rows = deciding_messages(looked_up(events), affected, params)
    messages = first_arrivals(checkpoint_df(events.sparkSession, message_table_of(rows, params)), events)

    touched = affected.select("id", F.concat(F.lit(params.index_prefix), F.col("day").cast("string")).alias("index_name"))
    winner = F.struct("phase", "event_partition", "event_offset", "start_partition", "start_offset")
    before = backfill_documents(messages.where(earlier), params).select("index_name", "id", winner.alias("_before"))
    after = backfill_documents(messages, params).select(*DOCUMENT_COLUMNS).join(touched, ["index_name", "id"], "left_semi")
    change = F.when(F.col("_before").isNull(), "new").when(~winner.eqNullSafe(F.col("_before")), "replaced")
    return (after.join(before, ["index_name", "id"], "left").withColumn("change", change)
            .where(F.col("change").isNotNull()).select(*DOCUMENT_COLUMNS, "change"))


def correlate_increment(spark: SparkSession, base_dir: str, cutoff: str = "2026-02-16T12:00:00Z",
                        params: FlowParams = DEFAULT) -> DataFrame:
    """The documents that events read from ``cutoff`` on add to the daily indices or replace
    there, late events for old days included."""
    return changed_documents(read_table(spark, base_dir, "process_events"), cutoff, params)
