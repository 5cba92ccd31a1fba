"""Exact similarity join of documents by the Jaccard similarity of their word n-gram sets.

An inverted index holds, for each document, the first n-grams in the order of their
frequency, rarest first, just as many as any similar set must share one of. Most documents
have that many n-grams of their own and are never indexed. Two ways of skipping follow
from relations between sets:

* Within an index list, entries are grouped into blocks. Each entry's position bounds the
  size of the sets it can still match, so blocks whose best positions don't reach each
  other are skipped whole.
* In each list the set with the best position is compared with all others. Sets similar to
  it are in its component and aren't compared among themselves. For the others, the
  overlap of two sets is bounded by their known overlaps with that hub, and only pairs
  that may pass are compared. So pages made from one template, too different to pass, cost
  no comparisons of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.blocks import counts_in_order, counts_over_blocks, in_blocks, text_bytes
from eventweave.llm.components import connected_components
from eventweave.llm.fuse_filter import mix
from eventweave.llm.hashing import slices, word_hashes
from eventweave.llm.tables import documents, stored
from eventweave.session import ship_package


def ngram_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; of fewer words, one for all."""
    out = []
    factors = np.random.default_rng(width).integers(1, 2**63, width, dtype=np.uint64) | np.uint64(1)
    for start, end in slices(texts):
        words, _, counts = word_hashes(texts[start:end])
        joined = np.zeros(len(words), dtype=np.uint64)
        for i, factor in enumerate(factors):
            joined[:len(words) - i] += words[i:] * factor
        joined = mix(joined)
        for first, count in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
            if count >= width:
                out.append(np.unique(joined[first:first + count - width + 1]))
            else:
                whole = (words[first:first + count] * factors[:count]).sum(dtype=np.uint64, keepdims=True)
                out.append(mix(whole[:min(count, 1)]))
    return out


def _texts(table: pa.Table) -> list[bytes]:
    return [(text or "").encode() for text in table.column("text").to_pylist()]


def index_entries(docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Per document: its set's ``size`` and two hashes, and what the join needs to know.

    ``grams`` are the n-grams to index and ``reach`` the largest set each can match;
    ``shared`` are all n-grams that other documents have too. All three are empty if no
    other document can be similar.
    """
    size = text_bytes(docs, text)
    blocks = in_blocks(docs, key, text, size)

    def distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = ngram_sets(_texts(table), width)
        return np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), return_counts=True)

    def index(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = ngram_sets(_texts(table), width)
        every = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]))
        counts = counts_in_order(answers)
        rows = []
        for grams in sets:
            often = counts[np.searchsorted(every, grams)]
            order = np.lexsort((grams, often))
            n = len(grams)
            reach = (100 * n - (100 + percent) * np.arange(n)) // percent
            alone = int((often < 2).sum())
            useful = order[alone:][reach[alone:] * 100 >= n * percent]
            shared = grams[often > 1] if len(useful) else grams[:0]
            rows.append((n, int(grams.sum(dtype=np.uint64).view(np.int64)),
                         int(np.bitwise_xor.reduce(mix(grams, 5)).view(np.int64)) if n else 0,
                         grams[useful].view(np.int64), reach[alone:alone + len(useful)], shared.view(np.int64)))
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3
        names = ["size", "sum", "xor", "grams", "reach", "shared"]
        return pa.table([table.column("key"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["key", *names])

    key_type = docs.schema[key].dataType.simpleString()
    answers = counts_over_blocks(blocks, distinct, size)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        index, f"key {key_type}, size long, sum long, xor long, grams array<long>, reach array<long>, shared array<long>")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common``, the number of n-grams that the sets of ``a`` and ``b`` share."""
    mine = sets.select(F.col("key").alias("a"), F.col("shared").alias("shared_a"))
    others = sets.select(F.col("key").alias("b"), F.col("shared").alias("shared_b"))
    # One set may be the ``b`` of many pairs: they are dealt by ``a`` before any sets are compared.
    return (pairs.join(others, "b").join(mine, "a")
            .withColumn("common", F.size(F.array_intersect("shared_a", "shared_b"))).drop("shared_a", "shared_b"))


def similar(percent: int, common: str = "common", a: str = "size_a", b: str = "size_b") -> str:
    """``common`` elements make two sets similar: 100 * intersection >= percent * union."""
    return f"{100 + percent} * ({common}) >= {percent} * ({a} + {b})"


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets, from rows of ``index_entries`` with distinct sets."""
    entries = stored(sets.select("key", "size", F.size("shared").alias("n_shared"), F.explode(F.arrays_zip("grams", "reach")).alias("e"))
                     .select("key", "size", "n_shared", "e.grams", "e.reach"), "ngram-index")
    hubs = (entries.groupBy("grams").agg(F.min(F.struct(-F.col("reach"), "key", "size")).alias("hub"), F.count("*").alias("n"))
            .filter("n > 1").select("grams", F.col("hub.key").alias("hub"), F.col("hub.size").alias("hub_size")))
    lists = entries.join(hubs, "grams").filter("key <> hub")
    spokes = lists.select(F.col("key").alias("a"), F.col("hub").alias("b"), F.col("size").alias("size_a"),
                          F.col("hub_size").alias("size_b")).distinct()
    compared = stored(compare(spokes, sets), "ngram-join")
    direct = compared.filter(similar(percent)).select("a", "b")

    # What the hubs have left open: sets of one list in different components.
    component = connected_components(direct)
    known = (compared.select(F.col("a").alias("key"), F.col("b").alias("hub"), F.col("common").alias("with_hub"))
             .join(component, "key", "left")
             .join(component.select(F.col("key").alias("hub"), F.col("component").alias("around")), "hub", "left")
             .select("key", "hub", "with_hub", F.coalesce("component", "key").alias("component"),
                     (~F.coalesce(F.col("component") == F.col("around"), F.lit(False))).alias("outside")))
    members = lists.join(known, ["key", "hub"]).select(
        "grams", "key", "size", "reach", "component", "outside", "with_hub",
        (F.col("n_shared") - F.col("with_hub")).alias("beside_hub"))
    members = stored(_with_possible_partner(members, percent), "ngram-open")

    # Two sets share at most what both share with the hub and what both have beside it that any
    # other set has. That depends on four numbers, alike for many sets, so these are compared
    # first, then components, and only then the sets themselves.
    shape, side = ["size", "reach", "with_hub", "beside_hub"], _numbered
    shapes = members.groupBy("grams", *shape).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    most = "least(with_hub_a, with_hub_b) + least(beside_hub_a, beside_hub_b)"
    near = side(shapes, "_a").join(side(shapes, "_b"), "grams").filter(
        f"low_a < high_b and size_a <= reach_b and size_b <= reach_a and {similar(percent, most)}")
    both = [c + end for end in ("_a", "_b") for c in shape]
    blocks = members.select("grams", "component", *shape).distinct()
    for end in ("_a", "_b"):
        near = near.join(side(blocks, end), ["grams", *[c + end for c in shape]])
    near = near.filter("component_a < component_b").select("grams", *both, "component_a", "component_b")
    for end in ("_a", "_b"):
        near = near.join(side(members, end), ["grams", "component" + end, *[c + end for c in shape]])
    pairs = near.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "size_a", "size_b").distinct()
    return direct.unionByName(compare(pairs, sets).filter(similar(percent)).select("a", "b"))


def _with_possible_partner(members: DataFrame, percent: int) -> DataFrame:
    """The members of index lists that may be similar to one in another component.

    Sets outside the hub's component are held against the best that any set of their list
    has, then the others against the best that the remaining ones outside have. So a list
    costs as much as it has members, and few of them are left to pair.
    """
    for partner, judged in (F.lit(True), "outside"), (F.col("outside"), "not outside"):
        best = members.filter(partner).groupBy("grams").agg(
            F.min("size").alias("least_size"), F.max("with_hub").alias("most_with"), F.max("beside_hub").alias("most_beside"),
            F.max("outside").alias("open")).filter("open").drop("open")
        most = "least(with_hub, most_with) + least(beside_hub, most_beside)"
        hopeful = f"least_size <= reach and {similar(percent, most, 'size', 'least_size')}"
        members = members.join(best, "grams").filter(f"not ({judged}) or ({hopeful})").select(*members.columns)
    return members


def _numbered(rows: DataFrame, end: str) -> DataFrame:
    """Rows as one side of a pair, their columns but ``grams`` named with an ending."""
    return rows.select("grams", *[F.col(c).alias(c + end) for c in rows.columns if c != "grams"])


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, n_shingles, component) of every document.

    Two documents are linked if the Jaccard similarity of their sets of ``width``
    consecutive words is at least ``percent`` / 100; a component is the smallest key that
    links lead to. A-Z count as a-z. Texts with fewer words are one n-gram as a whole.
    Null and empty texts have no n-grams and link with nothing. Null keys keep a null
    component. Repeated rows are copies like any others.
    """
    ship_package(docs.sparkSession)
    index = stored(index_entries(docs, width, percent, key, text), "ngram-sets")
    same = ["size", "sum", "xor"]
    classes = index.filter("size > 0").groupBy(*same).agg(F.min("key").alias("first"))
    # One document stands for all with the same set.
    sets = (index.filter(F.size("grams") > 0).join(classes, same).filter(F.col("key") == F.col("first"))
            .dropDuplicates(["key"]))
    component = connected_components(similar_links(sets, percent)).withColumnRenamed("key", "first")
    return (index.select("key", *same).join(classes.join(component, "first", "left"), same, "left")
            .select("key", F.col("size").alias("n_shingles"), F.coalesce("component", "first", "key").alias("component")))


def keep_distinct(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One document of each group of similar ones, that with the smallest key.

    Of rows that repeat a key and its text one stays. Rows without a key all stay.
    """
    found = similar_groups(docs, width, percent, key, text)
    dropped = found.filter(F.col("key") != F.col("component")).select(F.col("key").alias(key))
    kept = docs.join(dropped, key, "left_anti")
    repeated = stored(found.filter("key is not null").groupBy(F.col("key").alias(key)).count().filter("count > 1").select(key),
                      "ngram-repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, key, "left_anti").unionByName(
        kept.join(repeated, key, "left_semi").dropDuplicates([key, text]).select(*kept.columns))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles."""
    return similar_groups(documents(spark, sf_dir), width=3, percent=90).select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
