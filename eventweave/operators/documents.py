"""Documents, their writes and the last-write-wins state of the daily indices.

A start document holds its start event and is written at once; a joined document holds
only the non-start event of a pair and is keyed by the start's id. Both go to the same
sink, where a later write replaces the document with that id in that daily index.

Write order is what an in-order replay gives: a write's trigger is the later of its two
events by position (event_time, partition, offset), its partner the earlier (a start
document is its own trigger and partner), and writes order by (trigger position, phase,
partner position) with phase 0 for start and 1 for joined documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.functions.timeutil import index_name, utc_date
from eventweave.params import DEFAULT, FlowParams

#: Columns of a write, in output order.
WRITE_COLUMNS = ["phase", "event_partition", "event_offset", "start_partition", "start_offset",
                 "index_name", "id", "latestUpdateTimestamp", "startEventAdded", "trigger_time"]

#: Columns that order writes; the greatest wins.
ORDER_COLUMNS = ["trigger_time", "trigger_partition", "trigger_offset", "phase",
                 "partner_time", "partner_partition", "partner_offset"]

DOCUMENT_COLUMNS = ["index_name", "id", "latestUpdateTimestamp", "startEventAdded", "phase",
                    "event_partition", "event_offset", "start_partition", "start_offset"]


def order_columns(extra_pos: tuple[str, ...] = ()) -> list[str]:
    """Write-order columns when positions carry ``extra_pos`` tie-break columns."""
    return (["trigger_time", "trigger_partition", "trigger_offset", *[f"trigger_{c}" for c in extra_pos], "phase",
             "partner_time", "partner_partition", "partner_offset", *[f"partner_{c}" for c in extra_pos]])


def start_writes(messages: DataFrame, params: FlowParams = DEFAULT, extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """One write per start message, holding just that start."""
    starts = messages.where(F.col("is_start"))
    return starts.select(
        *[F.col(c).alias(f"trigger_{c}") for c in extra_pos],
        *[F.col(c).alias(f"partner_{c}") for c in extra_pos],
        F.lit(0).alias("phase"),
        F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
        F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
        index_name(params.index_prefix, F.col("event_time")).alias("index_name"),
        F.col("id"),
        F.lit(None).cast("string").alias("latestUpdateTimestamp"),
        F.lit(False).alias("startEventAdded"),
        F.col("event_time").alias("trigger_time"),
        F.col("partition").alias("trigger_partition"), F.col("offset").alias("trigger_offset"),
        F.col("event_time").alias("partner_time"),
        F.col("partition").alias("partner_partition"), F.col("offset").alias("partner_offset"),
    )


def joined_writes(pairs: DataFrame, params: FlowParams = DEFAULT, extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """One write per correlated pair, holding the non-start event, keyed by the start's id
    and stamped with that event's payload timestamp."""
    other_later = ~F.col("other_first")

    def pick(later: bool, field: str) -> Column:
        o, s = F.col(f"other_{field}"), F.col(f"start_{field}")
        return F.when(other_later, o if later else s).otherwise(s if later else o)

    return pairs.select(
        *[pick(True, c).alias(f"trigger_{c}") for c in extra_pos],
        *[pick(False, c).alias(f"partner_{c}") for c in extra_pos],
        F.lit(1).alias("phase"),
        F.col("other_partition").alias("event_partition"), F.col("other_offset").alias("event_offset"),
        "start_partition", "start_offset",
        index_name(params.index_prefix, F.greatest("other_time", "start_time")).alias("index_name"),
        F.col("id"),
        F.col("other_payload_ts").alias("latestUpdateTimestamp"),
        F.lit(False).alias("startEventAdded"),
        pick(True, "time").alias("trigger_time"),
        pick(True, "partition").alias("trigger_partition"), pick(True, "offset").alias("trigger_offset"),
        pick(False, "time").alias("partner_time"),
        pick(False, "partition").alias("partner_partition"), pick(False, "offset").alias("partner_offset"),
    )


def latest_starts(messages: DataFrame, extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """The last start of each id and UTC day.

    They are all that last writes of daily documents need: in a day with starts, the last one
    writes, and only events after it write later, last of all with that start; in a day
    without, events write last with the latest start before them, which is the last one of
    its own day. So each event meets a start per neighbouring day at most, however many
    starts a window has.
    """
    position = F.struct("event_time", "partition", "offset", *extra_pos)
    return messages.where(F.col("is_start")).groupBy("id", utc_date(F.col("event_time"))).agg(
        F.max_by(F.struct(*messages.columns), position).alias("_last")).select("_last.*")


def document_writes(messages: DataFrame, pairs: DataFrame, params: FlowParams = DEFAULT,
                    extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """All writes of the live flow: start and joined documents, duplicates kept."""
    return start_writes(messages, params, extra_pos).unionByName(joined_writes(pairs, params, extra_pos))


def last_write(writes: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the write that is greatest in ``order``.

    ``max`` over a struct of the order columns followed by the payload compares
    lexicographically, so it picks the last write; partial aggregation collapses each
    key on the map side, so a hot key costs one row per task in the shuffle.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_last")
    reduced = writes.groupBy(*keys).agg(packed)
    return reduced.select(*keys, *[F.col("_last").getField(c).alias(c) for c in order + payload])


def final_documents(writes: DataFrame, extra_pos: tuple[str, ...] = ()) -> DataFrame:
    """What readers of the daily indices see: per (index_name, id), the last write."""
    payload = ["latestUpdateTimestamp", "startEventAdded", "event_partition", "event_offset",
               "start_partition", "start_offset"]
    order = order_columns(extra_pos)
    last = last_write(writes, ["index_name", "id"], order, payload)
    return last.select(*DOCUMENT_COLUMNS, *[c for c in order if c != "phase"])
