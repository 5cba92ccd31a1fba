"""Which documents newly read messages can change, and which messages decide them.

A message can only take part in writes triggered within one window after it, so it touches
the daily indices of that span. A daily document depends on its process's messages of that
day and of one window before it. All dates are UTC dates of event times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.functions.timeutil import utc_date
from eventweave.params import DEFAULT, FlowParams
from eventweave.session import checkpoint_df

#: Rows that a join may copy to every executor: some tens of MB of keys.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``limit`` rows. It is counted, so it
    should be materialised."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def _window_later(params: FlowParams) -> Column:
    """UTC date one window after a message."""
    return utc_date(F.timestamp_millis(F.unix_millis("event_time") + params.window_ms))


def affected_documents(fresh: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """(id, day) of every daily document that the ``fresh`` messages can add or change."""
    days = F.sequence(utc_date(F.col("event_time")), _window_later(params))
    return fresh.where(F.col("id").isNotNull()).select("id", F.explode(days).alias("day")).distinct()


def deciding_messages(messages: DataFrame, documents: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """The rows of ``messages`` that the daily ``documents`` (id, day) depend on.

    ``documents`` should be materialised. Their span of time is taken from it first, so that a
    scan of ``messages`` can leave out all others by event time.
    """
    first, last, count = documents.agg(F.min("day"), F.max("day"), F.count("*")).first()
    if first is None:
        return messages.limit(0)
    days_back = -(-params.window_ms // 86_400_000)
    # For each date of a message, the first document day from it on.
    needed = documents.select("id", F.explode(F.sequence(F.date_sub("day", days_back), "day")).alias("_date"), "day")
    needed = needed.groupBy(F.col("id").alias("_id"), "_date").agg(F.min("day").alias("_day"))
    start, end = (F.to_timestamp(F.lit(f"{day}T00:00:00Z")) for day in (first, last))
    span = messages.where((F.col("event_time") >= start - F.expr(f"INTERVAL {params.window_ms // 1000 + 1} SECONDS"))
                          & (F.col("event_time") < end + F.expr("INTERVAL 1 DAY")))
    decides = ((F.col("id") == F.col("_id")) & (utc_date(F.col("event_time")) == F.col("_date"))
               & (F.col("_day") <= _window_later(params)))
    few = count * (days_back + 1) <= BROADCAST_ROWS
    return span.join(F.broadcast(needed) if few else needed, decides, "left_semi")


def first_arrivals(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Some ``messages``, without those that ``events`` delivered earlier with other content.

    Messages found by their content may come from a later delivery, whose content doesn't
    count. Only the narrow position columns of ``events`` are read to find that out.
    ``messages`` should be materialised.
    """
    key = ["partition", "offset"]
    chosen = broadcast_if_small(messages.select(*key, F.col("arrival_time").alias("_arrival")))
    earlier = events.select(*key, "arrival_time").join(chosen, key).where("arrival_time < _arrival").select(*key).distinct()
    return messages.join(broadcast_if_small(checkpoint_df(messages.sparkSession, earlier)), key, "left_anti")
