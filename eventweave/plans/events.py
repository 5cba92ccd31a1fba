"""Per-event jobs: lookups, start classification, branch accounting, routing and
data-quality reports over the decoded event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.functions.nested import normalize, record_to_map
from eventweave.functions.text import equals_ignore_case
from eventweave.functions.timeutil import index_name, utc_hour
from eventweave.operators.messages import branch, dedupe_messages, is_start, message_table, with_lookups
from eventweave.params import DEFAULT, FlowParams
from eventweave.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "process_events")


def find_nested_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """bpiId, name and timestamp found at any depth of each event's payload."""
    looked = with_lookups(_events(spark, base_dir))
    return looked.select("partition", "offset", "arrival_time", F.col("id").alias("bpiId"), "name",
                         F.col("payload_ts").alias("timestamp"))


def is_start_event(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Whether each event starts a process (one row per input row)."""
    looked = with_lookups(_events(spark, base_dir))
    return looked.select("partition", "offset", "arrival_time", "id", "name",
                         is_start(F.col("id"), F.col("name"), params).alias("is_start"))


def normalize_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary payload values and map values as text, everything else unchanged."""
    events = _events(spark, base_dir)
    payload = events.schema["payload"].dataType
    legacy = payload["legacy"].dataType
    attrs = payload["attrs"].dataType
    norm_legacy = normalize(F.col("payload.legacy"), legacy)
    return events.select("partition", "offset", "arrival_time",
                         norm_legacy.getField("name").alias("legacy_name"),
                         norm_legacy.getField("bpiId").alias("legacy_bpiId"),
                         normalize(F.col("payload.attrs"), attrs).alias("attrs"))


def events_to_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payload as a field-name to text map holding every field, nulls included."""
    events = _events(spark, base_dir)
    event_map = record_to_map(F.col("payload"), events.schema["payload"].dataType)
    out = events.select("partition", "offset", "arrival_time", event_map.alias("event_map"))
    return out.withColumns({
        "n_fields": F.size("event_map"),
        "n_null": F.size(F.filter(F.map_values("event_map"), lambda v: v.isNull())),
    })


def split_events(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Rows, messages and null ids sent to each branch; both branches always reported."""
    looked = with_lookups(_events(spark, base_dir))
    tagged = looked.select("partition", "offset", F.col("id"),
                           branch(is_start(F.col("id"), F.col("name"), params)).alias("branch"))
    per_message = tagged.groupBy("branch", "partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_rows"))
    per_branch = per_message.groupBy("branch").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"),
        F.sum("null_rows").alias("n_null_id"))
    both = spark.range(1).select(F.explode(F.array(F.lit("start"), F.lit("other"))).alias("branch"))
    out = both.join(per_branch, "branch", "left")
    return out.select("branch", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_rows", "n_messages", "n_null_id")])


def rekey_events(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """The message key replaced by the correlation id, on both branches."""
    looked = with_lookups(_events(spark, base_dir))
    return looked.select("partition", "offset", "arrival_time", F.col("key").alias("old_key"),
                         F.col("id").alias("new_key"),
                         branch(is_start(F.col("id"), F.col("name"), params)).alias("branch"))


def route_daily_index(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Daily index of each message by the event clock and by the processing clock."""
    events = _events(spark, base_dir).select("partition", "offset", "arrival_time", "event_time")
    messages = dedupe_messages(events, ["partition", "offset", "arrival_time", "event_time"])
    out = messages.select("partition", "offset",
                          index_name(params.index_prefix, F.col("event_time")).alias("event_index"),
                          index_name(params.index_prefix, F.col("arrival_time")).alias("arrival_index"))
    return out.withColumn("moved", F.col("event_index") != F.col("arrival_index"))


DEDUPED_COLUMNS = ["partition", "offset", "key", "event_time", "schema_id", "arrival_time", "payload"]


def deduplicated_events(events: DataFrame) -> DataFrame:
    """One row per message with the full content of its earliest arrival and its copy count."""
    return dedupe_messages(events.select(*DEDUPED_COLUMNS), DEDUPED_COLUMNS, copies="n_copies")


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message keeping its first arrival, with the number of copies seen."""
    out = dedupe_messages(_events(spark, base_dir).select(*DEDUPED_COLUMNS[:-1]), DEDUPED_COLUMNS[:-1],
                          copies="n_copies")
    return out.select("partition", "offset", "key", "event_time", "schema_id", "arrival_time", "n_copies")


def keyless_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer schema, messages whose correlation id is missing or unusable."""
    messages = message_table(_events(spark, base_dir), extra=("schema_id",))
    id_ = F.col("id")
    trimmed = F.regexp_replace(id_, r"^\s+|\s+$", "")
    return messages.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(id_.isNull()).alias("n_null_id"),
        F.count_if(id_ == F.lit("")).alias("n_empty_id"),
        F.count_if(id_ != trimmed).alias("n_untrimmed_id"),
        F.count_if(F.instr(id_, "�") > 0).alias("n_replaced_id"),
    )


def start_name_variants(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Spellings of step names close to the start name and whether they count as starts."""
    messages = message_table(_events(spark, base_dir), params)
    relaxed = F.regexp_replace(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""), "-", "_")
    close = messages.where(equals_ignore_case(relaxed, params.start_name))
    out = close.groupBy("name").agg(F.count(F.lit(1)).alias("n_messages"),
                                    F.count_if("is_start").alias("n_starts"))
    return out.withColumn("near_miss", ~equals_ignore_case(F.col("name"), params.start_name))


def late_events(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Messages that first arrived later than the watermark delay after their event time."""
    messages = message_table(_events(spark, base_dir), params)
    lag_ms = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1000)).cast("bigint")
    out = messages.select("partition", "offset", "id", "is_start", "event_time", "arrival_time",
                          lag_ms.alias("lag_ms"))
    return out.where(F.unix_micros("arrival_time") - F.unix_micros("event_time") > F.lit(params.watermark_delay_ms * 1000))


def lateness_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per UTC hour of arrival, every row counted."""
    events = _events(spark, base_dir)
    lag = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1000)).cast("bigint")
    rows = events.select(utc_hour(F.col("arrival_time")).alias("hour"), lag.alias("lag"))
    pct = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000)
    out = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("p"), F.max("lag").alias("max_ms"))
    return out.select("hour", "n_rows", F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"),
                      F.col("p")[2].alias("p99_ms"), "max_ms")


def approx_keys_per_index(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Messages and approximate distinct process instances per daily index."""
    messages = message_table(_events(spark, base_dir), params)
    indexed = messages.select(index_name(params.index_prefix, F.col("event_time")).alias("index_name"), "id")
    return indexed.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_messages"),
                                             F.approx_count_distinct("id", 0.01).alias("approx_ids"))


def key_skew_report(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT,
                    min_share: float = 0.01) -> DataFrame:
    """Correlation ids holding at least ``min_share`` of all messages: the hot keys."""
    messages = message_table(_events(spark, base_dir), params)
    total = messages.select(F.count(F.lit(1))).scalar()
    per_id = messages.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("is_start").alias("n_starts"))
    out = per_id.withColumn("share", F.col("n_messages") / total)
    return out.where(F.col("n_messages") >= total * F.lit(min_share))


def step_transitions_df(messages: DataFrame) -> DataFrame:
    """From one row per message: how often, in how many processes and how fast one step
    follows another.

    A process's messages are ordered within each hour, and the hours are then linked by
    their last and first messages, so a process with very many events has no task of its own.
    """
    step = F.struct("event_time", "partition", "offset", "name")
    keyed = messages.where(F.col("id").isNotNull()).select("id", F.date_trunc("hour", "event_time").alias("hour"), step.alias("to"))
    in_hour = Window.partitionBy("id", "hour").orderBy("to.event_time", "to.partition", "to.offset")
    within = keyed.withColumn("from", F.lag("to").over(in_hour)).where(F.col("from").isNotNull()).select("id", "from", "to")
    hours = keyed.groupBy("id", "hour").agg(F.min("to").alias("to"), F.max("to").alias("last"))
    between = hours.withColumn("from", F.lag("last").over(Window.partitionBy("id").orderBy("hour"))).where(
        F.col("from").isNotNull()).select("id", "from", "to")
    gap = F.unix_millis("to.event_time") - F.unix_millis("from.event_time")
    moves = within.unionByName(between).select("id", F.col("from.name").alias("from_name"), F.col("to.name").alias("to_name"),
                                               gap.alias("gap"))
    by_id = moves.groupBy("from_name", "to_name", "id").agg(F.count("*").alias("n"), F.sum("gap").alias("total"),
                                                            F.max("gap").alias("longest"))
    return by_id.groupBy("from_name", "to_name").agg(
        F.sum("n").alias("n_transitions"), F.count("*").alias("n_ids"),
        (F.sum("total") / F.sum("n")).alias("mean_gap_ms"), F.max("longest").alias("max_gap_ms"))


def step_transitions(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """How processes move from step to step."""
    return step_transitions_df(message_table(read_table(spark, base_dir, "process_events"), params))
