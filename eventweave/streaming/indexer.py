"""The whole live flow into one stored index.

Each micro-batch of raw messages is decoded with the schemas registered by then, joined with
the stored events near it in time, and put into three tables in one commit: typed events,
rejects with their reason, and changes of documents. So a stop between any two steps loses
nothing, a replayed batch changes nothing, and no message can be too late: what it meets is
looked up in the stored events, not in a bounded state.

Changed documents then go to the search index in bulk. What it hasn't confirmed is sent again
with the next delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventweave.functions.nested import record_to_map
from eventweave.functions.text import utf8_text
from eventweave.functions.timeutil import truncate_ms
from eventweave.operators.documents import DOCUMENT_COLUMNS, order_columns
from eventweave.operators.increment import BROADCAST_ROWS, affected_documents, deciding_messages
from eventweave.operators.messages import with_start_flag
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.correlation import backfill_documents
from eventweave.plans.ingest import decoded_messages
from eventweave.session import kept
from eventweave.sinks.index_table import BulkSender, bulk_bodies, confirmed_bulk, latest_by_version
from eventweave.sinks.versions import VersionedTables
from eventweave.sources.avro import Registry, header_schema_id, to_spark_type
from eventweave.sources.tables import RELATED_EVENTS, TOPIC_MESSAGES
from eventweave.sources.topic import MESSAGE_KEY

EVENTS = T.StructType([
    *[TOPIC_MESSAGES[c] for c in MESSAGE_KEY],
    T.StructField("key", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("schema_id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("bpiId", T.StringType()), T.StructField("timestamp", T.StringType()),
    #: The event's own top-level fields as text.
    T.StructField("fields", RELATED_EVENTS.elementType)])
REJECTS = T.StructType([*TOPIC_MESSAGES.fields, T.StructField("reason", T.StringType())])
_KINDS = {"time": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType(), "phase": T.IntegerType()}
_ORDER = order_columns()
DOCUMENTS = T.StructType([
    T.StructField("index_name", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("latestUpdateTimestamp", T.StringType()), T.StructField("startEventAdded", T.BooleanType()),
    T.StructField("relatedEvents", RELATED_EVENTS),
    *[T.StructField(c, _KINDS[c.split("_")[-1]]) for c in DOCUMENT_COLUMNS if c.startswith(("event_", "start_"))],
    *[T.StructField(c, _KINDS[c.split("_")[-1]]) for c in _ORDER],
    #: The batch that made this change.
    T.StructField("batch", T.LongType())])
_DOCUMENT_KEY = ["index_name", "id"]
DELIVERIES = T.StructType([*[DOCUMENTS[c] for c in _DOCUMENT_KEY], T.StructField("version", T.LongType()),
                           T.StructField("confirmed", T.BooleanType())])


def open_index(spark: SparkSession, path: str) -> VersionedTables:
    """The tables of an index that messages are streamed into: events, rejects, documents
    (every change, of which the last counts) and deliveries (the answers to the last one)."""
    return VersionedTables(spark, path, {"events": EVENTS, "rejects": REJECTS, "documents": DOCUMENTS,
                                         "deliveries": DELIVERIES}, {"documents": "index_name"})


def _last_changes(documents: DataFrame) -> DataFrame:
    return latest_by_version(documents, _DOCUMENT_KEY, _ORDER, [c for c in DOCUMENTS.names if c not in _DOCUMENT_KEY])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The documents as readers of the daily indices see them, with their whole event."""
    return _last_changes(open_index(spark, path).read("documents")).select(
        "index_name", "id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents")


def decode(messages: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Each message's columns with ``reason`` (null if it is an event) and the columns of
    EVENTS in ``event``."""
    registry = Registry.from_table(writer_schemas)
    renamed = messages.withColumnsRenamed({"timestamp": "timestamp_msg"})
    decoded = decoded_messages(renamed, writer_schemas, registry)
    maps = [F.when(F.col("schema_id") == i, record_to_map(F.col("payload").getField(registry.field_name(i)), to_spark_type(s)))
            for i, s in sorted(registry.schemas.items())]
    fields = F.coalesce(*maps) if maps else F.lit(None).cast(EVENTS["fields"].dataType)
    event = decoded.withColumns({"fields": fields, "event_time": truncate_ms(F.col("timestamp_msg"))})
    columns = {"key": utf8_text(F.col("key")).alias("key")}
    event_struct = F.struct(*[columns.get(c, F.col(c)) for c in EVENTS.names])
    return event.select(*[F.col("timestamp_msg").alias(c) if c == "timestamp" else F.col(c) for c in messages.columns],
                        F.col("status").alias("reason"), event_struct.alias("event"))


def _span(rows: DataFrame, first: str, last: str) -> tuple[int | None, int | None, int]:
    """The span of time of some rows, in microseconds, and their number."""
    return rows.agg(F.min(F.unix_micros(first)), F.max(F.unix_micros(last)), F.count("*")).first()


def _within(rows: DataFrame, time: str, span: tuple[int | None, int | None, int]) -> DataFrame:
    """The rows of a span of time. A scan leaves out all others."""
    # The topic's times may be finer than milliseconds, those of events are not.
    first, last = (F.timestamp_micros(F.lit(None if x is None else x // 1000 * 1000 + extra)) for x, extra in zip(span, (0, 999)))
    return rows.where(F.col(time).between(first, last))


def store_messages(tables: VersionedTables, messages: DataFrame, writer_schemas: DataFrame, batch: int,
                   params: FlowParams = DEFAULT) -> None:
    """Decode a batch of messages, correlate them with what is stored, and publish events,
    rejects and changed documents together. A batch that is stored already is left out.

    Rejects whose writer schema has been registered since are decoded again in the same go.
    """
    before = tables.current()
    if before.marks.get("batch", -1) >= batch:
        return
    known = sorted(row.schema_id for row in writer_schemas.select("schema_id").collect())
    rejects, stored = tables.read("rejects", before), tables.read("events", before)
    newly = [i for i in known if i not in before.marks.get("schemas", known)]
    messages = messages.select(*TOPIC_MESSAGES.names)
    if newly:
        waiting = F.coalesce((F.col("reason") == "unknown_schema") & header_schema_id(F.col("value")).isin(newly), F.lit(False))
        messages = messages.unionByName(rejects.where(waiting).drop("reason"))
        rejects = rejects.where(~waiting)
    with kept() as keep:
        decoded = keep(decode(messages.dropDuplicates(MESSAGE_KEY), writer_schemas))
        # Copies of a message have the same time: those stored before lie in the same span.
        span = _span(decoded, "timestamp", "timestamp")
        events, bad = decoded.where("reason is null").select("event.*"), decoded.where("reason is not null").drop("event")
        events = events.join(_within(stored, "event_time", span).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        bad = bad.join(_within(rejects, "timestamp", span).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        add = {"events": tables.write("events", events)}
        fresh = tables.rows("events", [add["events"]])
        changed = _changed_documents(tables.read("documents", before), fresh, stored, params, keep)
        add["documents"] = tables.write("documents", changed.withColumn("batch", F.lit(batch)))
        replace = {}
        if newly:
            replace["rejects"] = tables.write("rejects", rejects.unionByName(bad))
        else:
            add["rejects"] = tables.write("rejects", bad)
    tables.publish(add, replace, batch=batch, schemas=known)
    tables.compact("events", lambda rows: rows.repartitionByRange("event_time").sortWithinPartitions("event_time"))
    tables.compact("rejects")
    tables.compact("documents", _last_changes)


def _changed_documents(documents: DataFrame, fresh: DataFrame, stored: DataFrame, params: FlowParams,
                       keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that the ``fresh`` events add or change, with their content."""
    def narrow(events: DataFrame) -> DataFrame:
        return events.select("partition", "offset", "event_time", F.col("bpiId").alias("id"), "name",
                             F.col("timestamp").alias("payload_ts"))

    events = stored.unionByName(fresh)
    affected = keep(affected_documents(narrow(fresh), params))
    messages = keep(with_start_flag(deciding_messages(narrow(events), affected, params), params))
    touched = affected.select("id", F.concat(F.lit(params.index_prefix), F.col("day").cast("string")).alias("index_name"))
    same = documents.join(touched, _DOCUMENT_KEY, "left_semi").select(*_DOCUMENT_KEY, *_ORDER)
    changed = keep(backfill_documents(messages, params).join(touched, _DOCUMENT_KEY, "left_semi")
                   .join(same, [*_DOCUMENT_KEY, *_ORDER], "left_anti"))

    # Each document's event is its last write's trigger or partner.
    span = _span(changed, "partner_time", "trigger_time")
    content = _within(events, "event_time", span).select(
        F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
        F.array("fields").alias("relatedEvents"))
    return content.join(F.broadcast(changed) if span[2] <= BROADCAST_ROWS else changed, ["event_partition", "event_offset"])


def deliver_changes(tables: VersionedTables, make_sender: Callable[[], BulkSender], **options) -> int:
    """Send the documents changed since the last delivery to the search index, and those it
    hasn't confirmed yet; returns how many remain unconfirmed.

    A document's version is the time of its last trigger, which never falls. Progress is kept
    only after all answers are in, so an interrupted delivery is repeated.
    """
    version = tables.current()
    reached = version.marks.get("batch", -1)
    changes = tables.read("documents", version)
    new = changes.where(F.col("batch") > version.marks.get("delivered", -1)).select(*_DOCUMENT_KEY)
    due = new.unionByName(tables.read("deliveries", version).where("not confirmed").select(*_DOCUMENT_KEY)).distinct()
    indices = [row.index_name for row in due.select("index_name").distinct().collect()]  # one a day
    current = _last_changes(changes.where(F.col("index_name").isin(indices))).join(due, _DOCUMENT_KEY, "left_semi")
    answers = confirmed_bulk(bulk_bodies(current, "trigger_time"), make_sender, **options)
    version = tables.publish(replace={"deliveries": tables.write("deliveries", answers)}, delivered=reached)
    return tables.read("deliveries", version).where("not confirmed").count()


def stream_index(messages: DataFrame, read_schemas: Callable[[], DataFrame], path: str, checkpoint: str,
                 make_sender: Callable[[], BulkSender] | None = None, params: FlowParams = DEFAULT,
                 processing_time: str | None = None):
    """Keep the index at ``path`` up to date with a stream of raw messages.

    ``read_schemas`` reads the schema registry; it is called for every batch, so schemas may be
    registered while the stream runs. With ``make_sender`` each batch's changes are also sent to
    a search index. Returns the streaming query, which ends by itself unless
    ``processing_time`` sets how often to look for new messages.
    """
    from eventweave.streaming.sinks import run_available

    tables = open_index(messages.sparkSession, path)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_messages(tables, batch, read_schemas(), batch_id, params)
        if make_sender:
            deliver_changes(tables, make_sender)

    return run_available(messages, checkpoint, store, processing_time=processing_time)
