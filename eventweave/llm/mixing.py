"""Mix a corpus's sources to target weights by systematic sampling, in SQL expressions.

Within a source every document expects the same number of copies: the source's target
words over its words. Summing these expectations along the source's documents and adding
one random offset, a document is emitted once per integer its share of the sum crosses.
Documents are ordered by size, so each size range contributes its exact share and the
words taken stay near the target even where a few documents hold most words.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.tables import documents, word_count

#: Relative weights, given to the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_COPIES = 3
#: A source's documents of one size class are ranked in this many hash buckets.
RANK_BUCKETS = 64


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source, from rows of (source, source_size).

    Together the targets equal all words. A source whose weight asks for more than
    ``max_copies`` times its words gets just that, and the others share the excess by
    weight. Sources fill up in the order of capacity per weight, so the level at which
    the first source isn't full holds for all later ones.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    index = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sized = (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), index + 1))
             .withColumn("_cap", F.lit(float(max_copies)) * F.col("source_size"))
             .withColumn("_fill", F.col("_cap") / F.col("_weight")))
    order = everything.orderBy("_fill", F.col("source").isNull(), "source")
    full_before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    levelled = sized.withColumn("_level", level).withColumn(
        "_common", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything))
    target = F.when(F.col("_fill") > F.col("_level"), F.col("_weight") * F.col("_common")).otherwise(F.col("_cap"))
    return levelled.select("source", "source_size", target.alias("target"))


def _content(docs: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c).cast("string") for c in docs.columns])


def with_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
                tie: str | None = None) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (its source's) and ``copies``.

    The text column may be replaced by a ready ``size`` column. Null texts have size 0; a
    null source is a source of its own, the last one. Documents of sources without words
    get no copies. Repeated rows count each. Input columns with the added names are
    replaced (but for a ready ``size``). Documents equal in size and key are told apart by the
    column ``tie``, or by a hash of all columns.
    """
    rows = docs.drop("source_size", "target", "copies")
    if text in docs.columns:
        rows = rows.withColumn("size", word_count(text))
    content = F.col(tie) if tie else _content(docs)
    rows = (rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
            .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
            .withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(RANK_BUCKETS)).cast("int")))
    cell = ["_source", "_class", "_bucket"]
    cells = rows.groupBy(*cell).agg(F.first(source).alias("source"), F.count("*").alias("_rows"),
                                    F.sum("size").alias("_words"))
    totals = cells.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(totals.drop("_source"), weights, max_copies).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    before = Window.partitionBy("_source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cells.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .join(targets, "_source").select(*cell, "_before", "source_size", "target"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", key, content))
    offset = random.Random(seed).randrange(1, 1024) / 1024
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    crossed = F.floor(expected * F.col("_rank") + offset) - F.floor(expected * (F.col("_rank") - 1) + offset)
    return (rows.join(offsets, cell).withColumn("_rank", rank).withColumn("copies", crossed.cast("int"))
            .drop(*cell, "_before", "_rank"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it has copies, with the input's columns,
    whatever their names (see ``with_copies``)."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), F.col(source).alias("origin"),
                         word_count(text).alias("size"), _content(docs).alias("tie"))
    mixed = with_copies(packed, key="key", source="origin", tie="tie", **options)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words every document gives to a mix of all sources at weights 5, 2, 1, repeating."""
    docs = documents(spark, sf_dir).select("doc_id", "source", word_count().alias("size"))
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
