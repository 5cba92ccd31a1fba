"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents taken of each class, at most.
SAMPLE_PER_CLASS = 3000


def held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                    per_class: int = SAMPLE_PER_CLASS) -> list[tuple[bytes, int]]:
    """Up to ``per_class`` texts of either class with their label, in a fixed random order.

    The sample is drawn from the narrow labels table first, so of the documents only the
    chosen ones move.
    """
    usable = labels.filter(~held_out(key) & F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    order = F.xxhash64(key)
    chosen = usable.filter("_label = 0").orderBy(order).limit(per_class).unionByName(
        usable.filter("_label = 1").orderBy(order).limit(per_class))
    # At most twice per_class short rows.
    # Ordered anew: the classes' first keys end at different hashes, and would not mix.
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key, F.lit("mixed")))
    return [((row[text] or "").encode(), row["_label"]) for row in rows.collect()]
