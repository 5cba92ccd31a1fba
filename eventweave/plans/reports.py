"""Reports over the correlation flow: hot keys, index load, orphans and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.functions.timeutil import index_name
from eventweave.operators.correlate import correlate
from eventweave.operators.matches import match_counts
from eventweave.params import DEFAULT, FlowParams
from eventweave.plans.correlation import backfill_documents, messages_of


def matches_of(spark: SparkSession, base_dir: str, params: FlowParams) -> DataFrame:
    """All messages with an id, with their number ``n`` of partners in the window join."""
    counts = match_counts(messages_of(spark, base_dir, params), params)
    return counts.withColumn("n", F.col("n_matches")[0])


def top_correlation_keys(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` process instances with the most correlated pairs, ties by id."""
    per_id = matches_of(spark, base_dir, params).groupBy("id").agg(
        F.sum(F.when(~F.col("is_start"), F.col("n"))).alias("n_pairs"), F.count_if("is_start").alias("n_starts"))
    # Top-k keeps k rows per task before the final merge; only k rows meet in one place.
    top = per_id.where("n_pairs > 0").orderBy(F.col("n_pairs").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_pairs").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "n_pairs", "n_starts")


def daily_index_summary(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per daily index: writes sent, split by kind, and documents left after last-write-wins."""
    # A pair is written when its later event comes, so it counts on that event's day.
    writes = matches_of(spark, base_dir, params).groupBy(index_name(params.index_prefix, F.col("event_time")).alias("index_name")).agg(
        F.count_if("is_start").alias("n_start_writes"), F.sum("n_before").alias("n_joined_writes"))
    documents = backfill_documents(messages_of(spark, base_dir, params), params).groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count_if(F.col("phase") == 1).alias("n_joined_documents"))
    return documents.join(writes, "index_name").select(
        "index_name", (F.col("n_start_writes") + F.col("n_joined_writes")).alias("n_writes"), "n_start_writes",
        "n_joined_writes", "n_documents", "n_joined_documents")


def orphan_starts(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Starts that no other event of their process came near within the window."""
    orphans = matches_of(spark, base_dir, params).where(F.col("is_start") & (F.col("n") == 0))
    return orphans.select(F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
                          "id", F.col("event_time").alias("start_time"),
                          index_name(params.index_prefix, F.col("event_time")).alias("index_name"))


def unmatched_events(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per process, keyed non-start events that matched no start, with its start count."""
    unmatched = ~F.col("is_start") & (F.col("n") == 0)
    per_id = matches_of(spark, base_dir, params).groupBy("id").agg(
        F.count_if(unmatched).alias("n_unmatched"), F.min(F.when(unmatched, F.col("event_time"))).alias("first_time"),
        F.max(F.when(unmatched, F.col("event_time"))).alias("last_time"), F.count_if("is_start").alias("n_starts"))
    return per_id.where("n_unmatched > 0")


def join_bucket_load(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Load of the window join per id and window-long span of time: its messages, the starts
    that they can match, and the pairs that they do form."""
    width = params.window_ms * 1000
    bucket = F.timestamp_micros(F.floor(F.unix_micros("event_time") / width) * width)
    load = matches_of(spark, base_dir, params).groupBy("id", bucket.alias("bucket_start")).agg(
        F.count_if(~F.col("is_start")).alias("n_others"), F.count_if("is_start").alias("n_starts"),
        F.coalesce(F.sum(F.when(~F.col("is_start"), F.col("n"))), F.lit(0)).alias("n_pairs"))
    # A bucket's starts also count for the buckets next to it.
    spread = F.explode(F.array(*[F.struct(F.lit(step).alias("step"), F.lit(step == 0).alias("own")) for step in (-1, 0, 1)]))
    near = load.withColumn("_to", spread).where(F.col("_to.own") | (F.col("n_starts") > 0))
    moved = F.timestamp_micros(F.unix_micros("bucket_start") + F.col("_to.step") * width)
    own = [F.max(F.when(F.col("_to.own"), F.col(c))).alias(c) for c in ("n_others", "n_starts", "n_pairs")]
    return near.groupBy("id", moved.alias("bucket_start")).agg(*own, F.sum("n_starts").alias("n_near_starts")).where(
        "n_others is not null").select("id", "bucket_start", "n_others", "n_starts", "n_near_starts", "n_pairs")


def window_coverage(spark: SparkSession, base_dir: str, minutes: Sequence[int] = (5, 10, 20, 40, 80, 160, 320),
                    params: FlowParams = DEFAULT) -> DataFrame:
    """Pairs, matched events and matched starts for other lengths of the join window, to
    choose one by what it would correlate."""
    counts = match_counts(messages_of(spark, base_dir, params), params, [60_000 * m for m in minutes])
    other = ~F.col("is_start")
    totals = [F.struct(
        F.lit(m).alias("window_minutes"),
        F.coalesce(F.sum(F.when(other, F.col("n_matches")[i])), F.lit(0)).alias("n_pairs"),
        F.count_if(other & (F.col("n_matches")[i] > 0)).alias("n_matched_events"),
        F.count_if(~other & (F.col("n_matches")[i] > 0)).alias("n_matched_starts")) for i, m in enumerate(minutes)]
    return counts.agg(F.array(*totals).alias("_w")).select(F.explode("_w").alias("_w")).select("_w.*")


def multi_start_pairs(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Non-start events matched by several starts, each written once per start."""
    pairs = correlate(messages_of(spark, base_dir, params), params)
    out = pairs.groupBy("other_partition", "other_offset", "id").agg(
        F.count(F.lit(1)).alias("n_starts"), F.min("start_time").alias("first_start_time"),
        F.max("start_time").alias("last_start_time"))
    return out.where(F.col("n_starts") >= 2)


def late_pair_loss(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per daily index of joined documents, the correlated pairs a stream with the
    watermark delay may miss: those where either event first arrived later than the
    delay after its event time."""
    messages = messages_of(spark, base_dir, params)
    pairs = correlate(messages, params, carry=("arrival_time",))
    delay = F.lit(params.watermark_delay_ms * 1000)

    def late(side: str):
        return F.unix_micros(f"{side}_arrival_time") - F.unix_micros(f"{side}_time") > delay

    indexed = pairs.select(index_name(params.index_prefix, F.greatest("other_time", "start_time")).alias("index_name"),
                           (late("other") | late("start")).alias("late"))
    out = indexed.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if("late").alias("n_late_pairs"))
    return out.withColumn("late_share", F.col("n_late_pairs") / F.col("n_pairs"))


def start_followups(spark: SparkSession, base_dir: str, params: FlowParams = DEFAULT) -> DataFrame:
    """Per start message, how many events of its process it was joined with before and
    after it, and the time of the last of them (null when none)."""
    messages = messages_of(spark, base_dir, params)
    per_start = correlate(messages, params).groupBy("start_partition", "start_offset").agg(
        F.count_if("other_first").alias("n_before"), F.count_if(~F.col("other_first")).alias("n_after"),
        F.max("other_time").alias("last_followup_time"))
    starts = messages.where(F.col("is_start")).select(
        F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"), "id",
        F.col("event_time").alias("start_time"))
    out = starts.join(per_start, ["start_partition", "start_offset"], "left")
    return out.select("start_partition", "start_offset", "id", "start_time",
                      F.coalesce(F.col("n_before"), F.lit(0)).alias("n_before"),
                      F.coalesce(F.col("n_after"), F.lit(0)).alias("n_after"), "last_followup_time")
