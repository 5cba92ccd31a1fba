"""Exact deduplication of a new batch of documents against an immutable snapshot.

The snapshot keeps one entry per distinct text and, per bucket of digests, a binary fuse
filter of its digests. A batch is first grouped by digest, so its own duplicates meet
without the snapshot. The filters then screen the groups: most new texts are turned away
after reading about nine bits a stored text. Only groups that pass join the snapshot's
entries of their digest, and there the texts themselves are compared.

Texts are equal when they are identical after replacing each run of ASCII white space by
one space; null counts as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm import fuse_filter
from eventweave.llm.tables import SPACES, documents, stored, text_or_empty
from eventweave.session import ship_package

#: Digests are spread over at least this many filters, and over more when a filter would
#: hold more entries than ENTRIES_PER_FILTER.
MIN_FILTERS = 256
ENTRIES_PER_FILTER = 1_000_000


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def digest(text: str = "text") -> Column:
    """Lowercase hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(normalised(text).cast("binary"), 256)


def groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the smallest key and the number of rows."""
    return digests.groupBy("digest").agg(F.min("key").alias("keep"), F.count("*").alias("n"))


def with_filter_bucket(entries: DataFrame, filters: int) -> DataFrame:
    prefix = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    return entries.withColumn("bucket", F.pmod(prefix, F.lit(filters)).cast("int"))


def _digest_keys(table: pa.Table) -> np.ndarray:
    """64 bits of each hex digest that the choice of the bucket doesn't use."""
    return np.array([int(x[16:32], 16) for x in table.column("digest").to_pylist()], dtype=np.uint64)


def build_filters(entries: DataFrame, filters: int) -> DataFrame:
    """The snapshot's filters, one row per bucket: (bucket, filter)."""
    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table.column("bucket")[:1],
                         "filter": pa.array([fuse_filter.build(_digest_keys(table))], pa.binary())})

    rows = with_filter_bucket(entries, filters).select("bucket", "digest")
    return rows.groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(batch: DataFrame, snapshot_filters: DataFrame, filters: int) -> DataFrame:
    """The digests of a batch's groups that the snapshot may hold."""
    def passing(rows: pa.Table, stored_filter: pa.Table) -> pa.Table:
        digests = rows.select(["digest"])
        if not len(rows) or not len(stored_filter):
            return digests.slice(0, 0)
        found = fuse_filter.contains(stored_filter.column("filter")[0].as_py(), _digest_keys(rows))
        return digests.filter(pa.array(found))

    rows = with_filter_bucket(batch, filters).select("bucket", "digest")
    return (rows.groupBy("bucket").cogroup(snapshot_filters.groupBy("bucket"))
            .applyInArrow(passing, "digest string"))


def same_texts(docs: DataFrame, pairs: DataFrame, key: str, text: str) -> DataFrame:
    """The digests whose documents ``keep`` and ``other`` have equal texts, byte by byte."""
    wanted = pairs.select("digest", F.explode(F.array("keep", "other")).alias(key))
    texts = (docs.select(key, text).join(wanted, key)
             .select("digest", digest(text).alias("_own"), normalised(text).alias("_text"))
             .filter(F.col("_own") == F.col("digest")))
    return (texts.groupBy("digest").agg(F.min("_text").alias("_a"), F.max("_text").alias("_b"))
            .filter(F.col("_a") == F.col("_b")).select("digest"))


def duplicate_groups(docs: DataFrame, rows: DataFrame, key: str, text: str) -> DataFrame:
    """The groups of equal texts: (digest, old, keep, n), a group of both sides in two rows.

    ``rows`` has (key, digest, old) of every document, ``old`` telling the snapshot's rows
    from the new batch's.
    """
    snapshot, batch = groups(rows.filter("old")), groups(rows.filter("not old"))
    filters = max(MIN_FILTERS, -(-rows.count() // ENTRIES_PER_FILTER))
    candidates = screen(batch, build_filters(snapshot, filters), filters)
    pairs = (batch.join(candidates, "digest", "left_semi").select("digest", F.col("keep").alias("other"))
             .join(snapshot.select("digest", "keep"), "digest"))
    known = same_texts(docs, pairs, key, text).withColumn("known", F.lit(True))
    sides = (snapshot.withColumn("old", F.array(F.lit(True))).unionByName(batch.withColumn("old", F.array(F.lit(False))))
             .join(known, "digest", "left")
             .withColumn("old", F.when(F.col("known"), F.array(F.lit(True), F.lit(False))).otherwise(F.col("old"))))
    merged = sides.groupBy("digest", "old").agg(F.min("keep").alias("keep"), F.sum("n").alias("n"))
    return merged.withColumn("old", F.explode("old"))


def resolve(docs: DataFrame, in_snapshot: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``digest``, the ``keep`` key of its group of equal texts and its size ``n``.

    ``in_snapshot`` (never null) tells the snapshot's rows from the new batch's. The
    smallest key of a group stays, on whichever side it is. Null keys come last; a group
    that has only null keys on a side isn't matched with the other side. An empty snapshot,
    batch or table is fine. Repeated rows count each.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.select(F.col(key).alias("key"), digest(text).alias("digest"), in_snapshot.alias("old")),
                  "exact-dedup")
    return rows.join(duplicate_groups(docs, rows, key, text), ["digest", "old"]).drop("old")


def deduplicate(docs: DataFrame, in_snapshot: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one per group of equal texts, with the input's columns."""
    ship_package(docs.sparkSession)
    marked = docs.withColumns({"_digest": digest(text), "_old": in_snapshot})
    rows = stored(marked.select(F.col(key).alias("key"), F.col("_digest").alias("digest"), F.col("_old").alias("old")),
                  "exact-dedup")
    found = duplicate_groups(docs, rows, key, text).select(
        F.col("digest").alias("_digest"), F.col("old").alias("_old"), F.col("keep").alias("_keep"))
    return (marked.join(found, ["_digest", "_old"]).filter(F.col(key).eqNullSafe(F.col("_keep")))
            .dropDuplicates(["_digest", "_old"]).select(*docs.columns))


def earlier_half(docs: DataFrame, key: str = "doc_id") -> Column:
    """Rows up to the median key: the part of a corpus to take as the stored snapshot."""
    median = docs.agg(F.percentile_approx(key, 0.5)).first()[0]
    return F.coalesce(F.col(key) <= F.lit(median), F.lit(False))


def find_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the later half arrives as a new batch."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return resolve(docs, earlier_half(docs)).select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))
