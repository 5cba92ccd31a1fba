"""Session, accumulation and shared-events jobs.

The live flow replaces documents; these jobs are the opt-in alternatives that keep every
event of a document or an activity session, and the binding of the flow to the shared
click-stream table (signups start processes, users are process instances).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions.text import equals_ignore_case
from eventweave.functions.timeutil import index_name, ntz_as_utc, truncate_ms, utc_format
from eventweave.operators.correlate import correlate
from eventweave.operators.documents import document_writes, order_columns
from eventweave.operators.messages import is_start
from eventweave.operators.sessions import position_text, sessionize
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.correlation import backfill_documents, messages_of
from eventweave.sources.tables import read_table

SIGNUP = FlowParams(start_name="SIGNUP")

_POSITION = ("event_time", "partition", "offset")


def _first_last(pos: Column, payload: Column | None = None) -> dict[str, tuple[Column, str]]:
    last = F.struct(pos.alias("p"), payload.alias("v")) if payload is not None else F.struct(pos.alias("p"))
    return {"_first": (F.min(pos), "min"), "_last": (F.max(last), "max")}


def session_documents_df(messages: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """One accumulated document per id and activity session."""
    keyed = messages.where(F.col("id").isNotNull())
    pos = F.struct(*[F.col(c) for c in _POSITION])
    measures = {
        "n_events": (F.count(F.lit(1)), "sum"),
        "n_starts": (F.count_if("is_start"), "sum"),
        **_first_last(pos, F.col("payload_ts")),
    }
    out = sessionize(keyed, ["id"], "event_time", params.session_gap_ms, measures)
    return out.select(
        "id", "session_start", "session_end", "n_events", "n_starts",
        (F.col("n_starts") > 0).alias("startEventAdded"),
        F.col("_last.v").alias("latestUpdateTimestamp"),
        position_text(F.col("_first.partition"), F.col("_first.offset")).alias("first_event"),
        position_text(F.col("_last.p.partition"), F.col("_last.p.offset")).alias("last_event"),
    )


def session_documents(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per process instance, its activity sessions split where it is quiet past the gap."""
    return session_documents_df(messages_of(spark, base_dir, params), params)


def accumulate_daily_documents(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per daily index and id, every written event kept in write order instead of the last.

    Only the ends of the merged list are reported, so the merge reduces to a minimum and
    a maximum by write order, combined on the map side.
    """
    messages = messages_of(spark, base_dir, params)
    writes = document_writes(messages, correlate(messages, params), params)
    order = F.struct(*[F.col(c) for c in order_columns()])
    out = writes.groupBy("index_name", "id").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_if(F.col("phase") == 0).alias("n_starts"),
        F.min(F.struct(order.alias("o"), F.col("latestUpdateTimestamp").alias("ts"),
                       F.col("event_partition").alias("p"), F.col("event_offset").alias("f"))).alias("_first"),
        F.max(F.struct(order.alias("o"), F.col("event_partition").alias("p"),
                       F.col("event_offset").alias("f"))).alias("_last"),
    )
    return out.select(
        "index_name", "id", "n_writes", "n_starts",
        F.col("_first.ts").alias("latestUpdateTimestamp"),
        (F.col("n_starts") > 0).alias("startEventAdded"),
        position_text(F.col("_first.p"), F.col("_first.f")).alias("first_event"),
        position_text(F.col("_last.p"), F.col("_last.f")).alias("last_event"),
    )


def session_flush(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT,
                  pass_origin: str = "2026-02-02T00:00:00Z", pass_seconds: int = 30) -> DataFrame:
    """Index state after periodic flushes: each 30-second pass of read time sessions only the
    messages read in it, writes every session and forgets it.

    The index keeps per (index_name, id) the write with the greatest (batch_id,
    session_end, session_start). An id is written in many passes and only one session per
    index survives, so sessions are first found and reduced to the survivors without
    their event lists; the lists are then gathered for the survivors alone, by joining the
    pass's events to each surviving session's time span.
    """
    messages = messages_of(spark, base_dir, params).where(F.col("id").isNotNull())
    origin = F.unix_micros(F.to_timestamp(F.lit(pass_origin)))
    passes = messages.withColumn(
        "batch_id", F.floor((F.unix_micros("arrival_time") - origin) / F.lit(pass_seconds * 1_000_000)).cast("bigint"))
    pos = F.struct(*[F.col(c) for c in _POSITION])
    measures = {
        "n_events": (F.count(F.lit(1)), "sum"),
        "n_starts": (F.count_if("is_start"), "sum"),
        "_last": (F.max(F.struct(pos.alias("p"), F.col("payload_ts").alias("v"))), "max"),
    }
    sessions = sessionize(passes, ["batch_id", "id"], "event_time", params.session_gap_ms, measures)
    docs = sessions.select(
        index_name(params.index_prefix, F.col("session_end")).alias("index_name"),
        "id", "batch_id", "session_start", "session_end", "n_events",
        (F.col("n_starts") > 0).alias("startEventAdded"),
        F.col("_last.v").alias("latestUpdateTimestamp"),
    )
    order = ["batch_id", "session_end", "session_start"]
    payload = ["n_events", "startEventAdded", "latestUpdateTimestamp"]
    last = docs.groupBy("index_name", "id").agg(
        F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w"))
    columns = ["batch_id", "session_start", "session_end", *payload]
    survivors = last.select("index_name", "id", *[F.col("_w").getField(c).alias(c) for c in columns])
    # Sessions of one (batch_id, id) are more than a gap apart, so the span picks exactly
    # the events of that session. Events stream through the join while the few surviving
    # sessions of a key are the side held per key, also for a hot id.
    events = passes.select(F.col("batch_id").alias("_b"), F.col("id").alias("_id"), pos.alias("_pos"))
    members = events.join(
        survivors, (F.col("batch_id") == F.col("_b")) & (F.col("id") == F.col("_id"))
        & F.col("_pos.event_time").between(F.col("session_start"), F.col("session_end")), "inner")
    listed = members.groupBy("index_name", "id", *columns).agg(F.array_sort(F.collect_list("_pos")).alias("_events"))
    return listed.select(
        "index_name", "id", *columns,
        F.array_join(F.transform("_events", lambda e: position_text(e.getField("partition"), e.getField("offset"))),
                     ",").alias("events"))


def _signup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared events table bound to the flow: distinct rows with a time."""
    events = read_table(spark, base_dir, "events").dropDuplicates().where(F.col("ts").isNotNull())
    return events.withColumn("event_time", truncate_ms(ntz_as_utc(F.col("ts"))))


def signup_correlation(spark: SparkSession, base_dir: str, params: FlowParams = SIGNUP) -> DataFrame:
    """Final daily documents of the flow on the shared events table."""
    events = _signup_events(spark, base_dir)
    messages = events.select(
        "event_time", F.lit(0).alias("partition"), F.col("event_id").alias("offset"),
        F.struct("user_id", "event_type", "value", "props").alias("tb"),
        F.col("user_id").cast("string").alias("id"),
        F.col("event_type").alias("name"),
        utc_format(F.col("event_time"), "yyyy-MM-dd HH:mm:ss.SSS").alias("payload_ts"),
    ).withColumn("is_start", is_start(F.col("id"), F.col("name"), params))
    docs = backfill_documents(messages, params, ("tb",))
    return docs.select("index_name", "id", F.col("event_offset").alias("event_id"), "phase",
                       F.col("start_offset").alias("start_event_id"), "latestUpdateTimestamp",
                       "startEventAdded")


def signup_sessions(spark: SparkSession, base_dir: str, params: FlowParams = SIGNUP) -> DataFrame:
    """Each user's activity sessions on the shared events table."""
    events = _signup_events(spark, base_dir).where(F.col("user_id").isNotNull())
    timed = events.withColumn("t", ntz_as_utc(F.col("ts")))
    measures = {
        "n_events": (F.count(F.lit(1)), "sum"),
        "n_signups": (F.count_if(F.coalesce(equals_ignore_case(F.col("event_type"), params.start_name),
                                            F.lit(False))), "sum"),
    }
    out = sessionize(timed, ["user_id"], "t", params.session_gap_ms, measures)
    return out.select("user_id", "session_start", "session_end", "n_events", "n_signups")
