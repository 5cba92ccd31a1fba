"""Activity sessions and ordered document merges.

Sessions split a key's events where the key is quiet for longer than a gap; events
exactly one gap apart share a session.

Plan: events are first aggregated per (key, cell), where cells are gap-wide time slots.
Any two events of one cell are less than a gap apart, so a cell never splits and its
events can be combined on the map side like any aggregate. Sessions are then found over
cells: a window per key ordered by cell, with at most one row per gap of time span, so
a hot key costs rows in proportion to its time span, never to its event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a cell-level measure combines into its session: Spark aggregate functions by name.
_MERGES = {"sum": F.sum, "min": F.min, "max": F.max, "bool_or": F.bool_or, "concat": None}


def sort_by_key(arr: Column, key: str = "_k") -> Column:
    """Sort an array of structs by their orderable field ``key`` (values may be maps)."""
    def cmp(left: Column, right: Column) -> Column:
        a, b = left.getField(key), right.getField(key)
        return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))
    return F.array_sort(arr, cmp)


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_ms: int,
               measures: dict[str, tuple[Column, str]]) -> DataFrame:
    """One row per (keys, session) with session_start, session_end and the measures.

    ``measures`` maps an output name to (cell aggregate, merge) where merge is one of
    sum, min, max, bool_or, or concat for arrays ordered by cell.
    """
    keys = list(keys)
    cell = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_ms * 1000)).alias("_cell")
    cells = df.groupBy(*keys, cell).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"),
        *[agg.alias(name) for name, (agg, _) in measures.items()])
    by_key = Window.partitionBy(*keys).orderBy("_cell")
    prev_end = F.lag("_end").over(by_key)
    quiet = F.unix_micros(F.col("_start")) - F.unix_micros(prev_end) > F.lit(gap_ms * 1000)
    opened = F.when(prev_end.isNull() | quiet, F.lit(1)).otherwise(F.lit(0))
    numbered = cells.withColumn("_new", opened).withColumn(
        "_session", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merges = []
    for name, (_, how) in measures.items():
        if how == "concat":
            ordered = sort_by_key(F.collect_list(F.struct(F.col("_cell").alias("_k"), F.col(name).alias("_v"))))
            merges.append(F.flatten(F.transform(ordered, lambda e: e.getField("_v"))).alias(name))
        else:
            merges.append(_MERGES[how](name).alias(name))
    out = numbered.groupBy(*keys, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), *merges)
    return out.drop("_session")


def position_text(partition: Column, offset: Column) -> Column:
    """An event named as partition:offset."""
    return F.concat_ws(":", partition.cast("string"), offset.cast("string"))


def merge_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str], events: str = "relatedEvents",
                  first: Sequence[str] = ("latestUpdateTimestamp",), flag: str = "startEventAdded") -> DataFrame:
    """Fold each key's documents in ``order``: event lists concatenated left then right,
    the flag ORed, and the ``first`` fields kept from the first document (even null).

    The fold is associative but not commutative, so lists are sorted by ``order`` after
    collection; partial collection on the map side keeps the shuffle to one row per key
    and task.
    """
    keys, order = list(keys), list(order)
    ordered = sort_by_key(F.collect_list(F.struct(F.struct(*[F.col(c) for c in order]).alias("_k"),
                                                  F.col(events).alias("_ev"))))
    head = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in first]))
    merged = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_writes"), head.alias("_head"), F.bool_or(flag).alias(flag),
        F.flatten(F.transform(ordered, lambda e: e.getField("_ev"))).alias(events))
    return merged.select(*keys, "n_writes", *[F.col("_head").getField(c).alias(c) for c in first], flag, events)
