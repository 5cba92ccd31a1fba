"""Jobs over the raw topic: scan, audit, redelivery and gap checks, schema resolution,
decoding into typed events with a rejects table, and the end-to-end correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from eventweave.functions.nested import find_nested, record_to_json
from eventweave.functions.text import union_members
from eventweave.functions.timeutil import truncate_ms
from eventweave.operators.messages import is_start
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.correlation import backfill_documents
from eventweave.operators.documents import DOCUMENT_COLUMNS
from eventweave.sources.avro import (
    Registry,
    decode_messages,
    header_schema_id,
    header_status,
    is_nullable,
    named_types,
    parse_schema,
    to_spark_type,
    type_name,
)
from eventweave.sources.tables import read_table
from eventweave.sources.topic import MESSAGE_KEY, audit_rows, distinct_messages, key_text, to_events

#: Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ["null_value", "bad_header", "unknown_schema", "bad_datum", "id_not_text"]

TYPED_COLUMNS = ["key", "partition", "offset", "event_time", "schema_id", "name", "bpiId", "timestamp",
                 "payload_json"]


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def scan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic read in full as string-keyed events, one row per message."""
    return to_events(distinct_messages(_messages(spark, base_dir)))


def audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every consumed row's key and position, repeated deliveries included."""
    return audit_rows(_messages(spark, base_dir))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the topic delivered more than once."""
    counts = _messages(spark, base_dir).groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") > 1).select("partition", "offset", "deliveries")


def offset_gaps(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing inside each partition's seen range.

    Offsets are cut into blocks so no task holds a whole partition: gaps inside a block
    come from a window over that block, gaps between blocks from a window over per-block
    minima and maxima, which has one row per block.
    """
    blk = F.floor(F.col("offset") / F.lit(block))
    seen = messages.select("topic", "partition", "offset").withColumn("blk", blk)
    seen = seen.repartition("topic", "partition", "blk").dropDuplicates(["topic", "partition", "blk", "offset"])
    within = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = seen.withColumn("prev", F.lag("offset").over(within)).where(F.col("offset") - F.col("prev") > 1)
    inner = inner.select("partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    blocks = seen.groupBy("topic", "partition", "blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("blk")
    outer = blocks.withColumn("prev_hi", F.lag("hi").over(across)).where(F.col("lo") - F.col("prev_hi") > 1)
    outer = outer.select("partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(outer)
    return gaps.withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def audit_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of offsets the audit trail lacks inside each partition's consumed range."""
    return offset_gaps(_messages(spark, base_dir))


def framed(messages: DataFrame, writer_schemas: DataFrame) -> DataFrame:
    """Messages with header status and schema id, joined to the registry.

    status is null when the header is good and the schema registered; otherwise
    null_value, bad_header or unknown_schema. The registry is a small table, so the join
    broadcasts it.
    """
    registry = writer_schemas.select("schema_id", "subject", "version", F.lit(True).alias("_known"))
    with_header = messages.withColumns({"_hstatus": header_status(F.col("value")),
                                        "schema_id": header_schema_id(F.col("value"))})
    joined = with_header.join(F.broadcast(registry), "schema_id", "left")
    status = F.coalesce(F.col("_hstatus"), F.when(F.col("_known").isNull(), F.lit("unknown_schema")))
    return joined.withColumn("status", status).drop("_hstatus", "_known")


def resolve_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's writer schema from its header, joined to the registry.

    Headers are read on every row, before repeated deliveries are removed, so the shuffle
    that removes them carries the few resolved columns and not the message values.
    """
    out = framed(_messages(spark, base_dir), read_table(spark, base_dir, "writer_schemas"))
    ok = F.col("status").isNull()
    resolved = out.select(*MESSAGE_KEY, F.coalesce(F.col("status"), F.lit("ok")).alias("status"),
                          "schema_id", F.when(ok, F.col("subject")).alias("subject"),
                          F.when(ok, F.col("version")).alias("version"))
    return distinct_messages(resolved).select("partition", "offset", "status", "schema_id", "subject", "version")


def _is_text(col, dtype):
    """Whether a value is text or bytes; where it may have several types, its own one counts."""
    members = union_members(dtype)
    if not members:
        return F.lit(isinstance(dtype, (StringType, BinaryType)))
    return F.coalesce(*[F.when(col.getField(f.name).isNotNull(), _is_text(col.getField(f.name), f.dataType)) for f in members])


def _typed_lookup(col, dtype: StructType, field: str):
    """Lookup of ``field`` as text plus whether the value found has a text type."""
    from eventweave.functions import nested

    def tagged(c, t):
        return F.when(c.isNotNull(), F.struct(nested.as_text(c, t).alias("v"), _is_text(c, t).alias("text")))

    def walk(c, t):
        if not isinstance(t, StructType):
            return None
        parts = []
        for f in t.fields:
            child = c.getField(f.name)
            if f.name == field:
                parts.append(tagged(child, f.dataType))
                break
            if isinstance(f.dataType, StructType):
                sub = walk(child, f.dataType)
                if sub is not None:
                    parts.append(sub)
            elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
                et = f.dataType.elementType
                if nested._can_hold(et, field):
                    per = F.transform(child, _element(walk, et))
                    parts.append(F.get(F.filter(per, lambda v: v.isNotNull()), 0))
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else F.coalesce(*parts)

    return walk(col, dtype)


def _element(walk, et):
    def look(e):
        return walk(e, et)
    return look


def decoded_messages(messages: DataFrame, writer_schemas: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Every distinct message with its final status (null when valid) and typed lookups."""
    registry = registry or Registry.from_table(writer_schemas)
    base = framed(messages, writer_schemas)
    decoded = decode_messages(base, registry)
    lookups = {"name": [], "bpiId": [], "timestamp": [], "json": []}
    id_is_text = []
    payload = F.col("payload")
    for sid in sorted(registry.schemas):
        sub = payload.getField(registry.field_name(sid))
        dtype = to_spark_type(registry.schemas[sid])
        for field in ("name", "bpiId", "timestamp"):
            lookups[field].append(find_nested(sub, dtype, field))
        lookups["json"].append(record_to_json(sub, dtype))
        typed = _typed_lookup(sub, dtype, "bpiId")
        if typed is not None:
            id_is_text.append(typed.getField("text"))
    out = decoded.withColumns({
        "name": F.coalesce(*lookups["name"]) if lookups["name"] else F.lit(None).cast("string"),
        "bpiId": F.coalesce(*lookups["bpiId"]) if lookups["bpiId"] else F.lit(None).cast("string"),
        "timestamp": F.coalesce(*lookups["timestamp"]) if lookups["timestamp"] else F.lit(None).cast("string"),
        "payload_json": F.coalesce(*lookups["json"]) if lookups["json"] else F.lit(None).cast("string"),
    })
    not_text = ~F.coalesce(*id_is_text) if id_is_text else F.lit(False)
    status = F.coalesce(F.col("status"), F.when(F.coalesce(not_text, F.lit(False)), F.lit("id_not_text")))
    return out.withColumn("status", status)


def typed_events(decoded: DataFrame) -> DataFrame:
    """Valid messages as typed events."""
    ok = decoded.where(F.col("status").isNull())
    return ok.select(key_text(F.col("key")).alias("key"), "partition", "offset",
                     F.col("timestamp_msg").alias("event_time"), "schema_id", "name", "bpiId",
                     F.col("timestamp").alias("timestamp"), "payload_json")


def rejects(decoded: DataFrame) -> DataFrame:
    """Undecodable messages with the first reason that failed."""
    bad = decoded.where(F.col("status").isNotNull())
    return bad.select("partition", "offset", "value", F.col("status").alias("reason"))


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _messages(spark, base_dir).withColumnRenamed("timestamp", "timestamp_msg").dropDuplicates(MESSAGE_KEY)
    return decoded_messages(raw, read_table(spark, base_dir, "writer_schemas"))


def ingest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw framed Avro messages of mixed writer schemas decoded into typed events."""
    return typed_events(_decoded(spark, base_dir))


def message_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message (topic, partition, offset): its rows and its ingest outcome with the
    header fields (status, schema_id, subject, version, timestamp_msg).

    Each row is decoded where it is read, so only these narrow columns cross the shuffle
    that gathers a message's copies, never the message values. Copies are identical rows,
    so any one's outcome stands for the message.
    """
    raw = _messages(spark, base_dir).withColumnRenamed("timestamp", "timestamp_msg")
    decoded = decoded_messages(raw, read_table(spark, base_dir, "writer_schemas"))
    fields = ["status", "schema_id", "subject", "version", "timestamp_msg"]
    per_message = decoded.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.any_value(F.struct(*fields)).alias("_m"))
    return per_message.select(*MESSAGE_KEY, "n_rows", *[F.col("_m").getField(c).alias(c) for c in fields])


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and rows per ingest outcome: ok or the first reason for rejection."""
    outcomes = message_outcomes(spark, base_dir)
    return outcomes.groupBy(F.coalesce(F.col("status"), F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n_rows").alias("n_rows"))


def schema_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per schema id found in message headers, and how much of it fails."""
    outcomes = message_outcomes(spark, base_dir).where(F.col("schema_id").isNotNull())
    failed = F.col("status").isin("unknown_schema", "bad_datum", "id_not_text")
    return outcomes.groupBy("schema_id").agg(
        F.first("subject", ignorenulls=True).alias("subject"), F.first("version", ignorenulls=True).alias("version"),
        F.count(F.lit(1)).alias("n_messages"), F.min("timestamp_msg").alias("first_time"),
        F.max("timestamp_msg").alias("last_time"), F.count_if(failed).alias("n_failed"))


def ingest_and_correlate(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """From the raw topic to final daily documents: decode, drop rejects, correlate.

    The flow reads the decoded events three times (start writes and both sides of the
    join). Messages are decoded before repeated deliveries are removed, so the shuffle of
    that removal sits above the decoder: the three reads share it as one reused exchange
    and each message is decoded once. Only the columns the flow needs cross the shuffle.
    """
    raw = _messages(spark, base_dir).withColumnRenamed("timestamp", "timestamp_msg")
    decoded = decoded_messages(raw, read_table(spark, base_dir, "writer_schemas"))
    content = ["event_time", "name", "bpiId", "timestamp"]
    ok = decoded.where(F.col("status").isNull()).withColumnRenamed("timestamp_msg", "event_time")
    # Copies are identical rows, so any one stands for the message. The columns travel
    # packed in one struct: every read of the result then needs the same shuffle.
    one = ok.groupBy(*MESSAGE_KEY).agg(F.any_value(F.struct(*content)).alias("_m"))
    return correlate_decoded(one.select(*MESSAGE_KEY, *[F.col("_m").getField(c).alias(c) for c in content]), params)


def correlate_decoded(events: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Final daily documents over typed events (one row per valid message): event time is
    the message time truncated to milliseconds, ids and names the decoded lookups."""
    messages = events.select(
        "partition", "offset", truncate_ms(F.col("event_time")).alias("event_time"),
        F.col("bpiId").alias("id"), "name", F.col("timestamp").alias("payload_ts"),
    ).withColumn("is_start", is_start(F.col("id"), F.col("name"), params))
    return backfill_documents(messages, params).select(*DOCUMENT_COLUMNS)


# Schema-level jobs over the registry -----------------------------------------------------

def _avro_paths(schema, field: str, names: dict, prefix: str = "") -> list[tuple[str, str]]:
    """Candidate paths of a lookup in an Avro record schema, with their type names."""
    from eventweave.sources.avro import _resolve, non_null_branches

    def unwrap(t):
        t = _resolve(t, names)
        if isinstance(t, list):
            branches = non_null_branches(t)
            return _resolve(branches[0], names) if len(branches) == 1 else t
        return t

    record = unwrap(schema)
    out: list[tuple[str, str]] = []
    for f in record.get("fields", []):
        path = f"{prefix}{f['name']}"
        if f["name"] == field:
            out.append((path, type_name(f["type"], names)))
            break
        t = unwrap(f["type"])
        if isinstance(t, dict) and t.get("type") in ("record", "error"):
            out.extend(_avro_paths(t, field, names, path + "."))
        elif isinstance(t, dict) and t.get("type") == "array":
            items = unwrap(t["items"])
            if isinstance(items, dict) and items.get("type") in ("record", "error"):
                out.extend(_avro_paths(items, field, names, path + "[]."))
    return out


def _schema_rows(writer_schemas: DataFrame):
    from eventweave.session import ship_package

    ship_package(writer_schemas.sparkSession)
    return writer_schemas.select("schema_id", "schema_json")


def lookup_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer schema and looked-up field, the ordered candidate paths and their types."""
    import pandas as pd

    def paths(batches):
        for pdf in batches:
            rows = []
            for sid, text in zip(pdf["schema_id"], pdf["schema_json"]):
                schema = parse_schema(text)
                names = named_types(schema)
                for field in ("bpiId", "name", "timestamp"):
                    found = _avro_paths(schema, field, names)
                    rows.append((int(sid), field, [p for p, _ in found], [t for _, t in found]))
            yield pd.DataFrame(rows, columns=["schema_id", "field", "paths", "types"])

    schema = "schema_id int, field string, paths array<string>, types array<string>"
    return _schema_rows(read_table(spark, base_dir, "writer_schemas")).mapInPandas(paths, schema)


def unified_payload_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """All writer schemas' top-level fields combined by name, with type conflicts flagged."""
    import pandas as pd

    def fields(batches):
        for pdf in batches:
            rows = []
            for sid, text in zip(pdf["schema_id"], pdf["schema_json"]):
                schema = parse_schema(text)
                names = named_types(schema)
                for f in schema.get("fields", []):
                    rows.append((f["name"], int(sid), type_name(f["type"], names), is_nullable(f["type"])))
            yield pd.DataFrame(rows, columns=["field", "schema_id", "type", "nullable"])

    per_schema = _schema_rows(read_table(spark, base_dir, "writer_schemas")).mapInPandas(
        fields, "field string, schema_id int, type string, nullable boolean")
    total = read_table(spark, base_dir, "writer_schemas").select(F.count_distinct("schema_id")).scalar()
    out = per_schema.groupBy("field").agg(
        F.count_distinct("schema_id").cast("int").alias("n_schemas"), F.min("schema_id").alias("first_schema"),
        F.array_sort(F.collect_set("type")).alias("types"), F.bool_or("nullable").alias("_declared_null"))
    return out.select("field", "n_schemas", "first_schema", "types",
                      (F.col("_declared_null") | (F.col("n_schemas") < total)).alias("nullable"),
                      (F.size("types") > 1).alias("conflict"))

