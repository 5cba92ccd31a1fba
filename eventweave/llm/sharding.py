"""Reproducible shuffle of a corpus into shards of near-equal row counts.

Rows get global numbers 0..n-1, a Feistel network permutes the numbers, and the permuted
number gives shard and slot by division. Any row's place can be computed from its number
alone, and the same rows always land in the same places, whatever the cluster's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.tables import documents, text_or_empty
from eventweave.session import ship_package

#: Rows are numbered within this many hash buckets, so no task ranks more than its share.
NUMBER_BUCKETS = 4096
ROUNDS = 4


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A pseudo-random permutation of 0..total-1, applied to ``numbers``.

    A balanced Feistel network permutes the next power of four; numbers that leave the
    range are permuted again until they are back in it (cycle walking).
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 2**63, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(numbers, dtype=np.uint64))
    outside = np.flatnonzero(out >= total)
    while len(outside):
        out[outside] = once(out[outside])
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def number_rows(docs: DataFrame, key: str) -> DataFrame:
    """Add ``_number`` (0..n-1, in an order that only the rows decide) and ``_total``.

    Rows with equal keys are ordered by their other columns; rows equal in all columns
    are interchangeable.
    """
    content = F.xxhash64(*[F.col(c).cast("string") for c in docs.columns])
    rows = docs.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(NUMBER_BUCKETS)))
    counts = rows.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    # At most NUMBER_BUCKETS rows, so one task can sum them and every task can hold them.
    all_buckets = Window.partitionBy(F.lit(0))
    before = all_buckets.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(all_buckets).alias("_total"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key), content))
    return (rows.withColumn("_rank", rank).join(F.broadcast(offsets), "_bucket")
            .withColumn("_number", F.col("_before") + F.col("_rank") - 1)
            .drop("_bucket", "_rank", "_before"))


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..n_shards-1) and ``slot`` (0, 1, ... without gaps in each shard).

    Shard sizes differ by at most one row. Null keys are keys like any other, repeated
    rows get a place each, and input columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty one.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), seed) if len(number) else number)

    numbered = number_rows(docs.drop("shard", "slot"), key)
    placed = numbered.withColumn("_place", place("_number", "_total"))
    return (placed.withColumn("shard", F.pmod("_place", F.lit(n_shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("_number", "_total", "_place"))


def write_shards(docs: DataFrame, path: str, n_shards: int, key: str = "doc_id", seed: int = 0) -> None:
    """Write documents to one folder per shard, each file holding a run of slots in order."""
    placed = assign_shards(docs, n_shards, key, seed)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in 40 shards of equal row counts, with its size and checksum."""
    text = text_or_empty()
    docs = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
