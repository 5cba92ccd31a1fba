"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(key, component) for every key in ``links`` (a, b); a component is its smallest key.

    Each round hangs every key's larger neighbours, then its smaller ones, onto the
    smallest key around it. The links turn into stars in about log(n) rounds. Links are
    kept as rows only, so neither a large component nor a key with many links meets one
    task.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        down = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .distinct())
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.filter("a > b").distinct(), "components")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("key"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("key"), F.col("b").alias("component")).distinct()))
