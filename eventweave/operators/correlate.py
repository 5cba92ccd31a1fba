"""The windowed correlation join of non-start events with starts.

A non-start event pairs with every start of the same id whose event time lies within the
window in either direction, bounds inclusive. Null ids never pair; ids compare exactly.

Plan: the join is an equi-join on (id, time bucket) plus the range condition. Buckets are
twice the window wide; each other event falls in one bucket and each start is copied to
the one or two buckets its window touches, so each pair is produced exactly once. The
bucket spreads a hot id over its whole time span instead of one task, and what skew
remains inside one bucket is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.params import DEFAULT, FlowParams

_SIDES = ("partition", "offset", "event_time")


def _bucket(ts: Column, width_ms: int) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(width_ms))


def within_window(other_time: Column, start_time: Column, window_ms: int) -> Column:
    """other_time lies within window_ms of start_time, both bounds inclusive."""
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_ms / 1000.0).cast("decimal(18,6)"))
    return other_time.between(start_time - window, start_time + window)


def correlate(messages: DataFrame, params: FlowParams = DEFAULT, carry: tuple[str, ...] = ("payload_ts",),
              bucket_ms: int | None = None, extra_pos: tuple[str, ...] = (), starts: DataFrame | None = None) -> DataFrame:
    """Every (other, start) pair of the window join.

    ``messages`` needs id, is_start, partition, offset and event_time, one row per message.
    A message's position is (event_time, partition, offset, *extra_pos); ``extra_pos``
    orders messages that share partition and offset.
    Output: id, other_partition, other_offset, other_time, start_partition, start_offset,
    start_time, other_first, plus ``other_<c>`` and ``start_<c>`` for each carried column
    and each ``extra_pos`` column. ``starts`` limits the pairs to some of the starts.
    """
    carry = tuple(carry) + tuple(c for c in extra_pos if c not in carry)
    width = bucket_ms or 2 * params.window_ms
    keyed = messages.where(F.col("id").isNotNull())
    starts = (keyed if starts is None else starts).where(F.col("is_start")).select(
        F.col("id"),
        *[F.col(c).alias(f"start_{_short(c)}") for c in _SIDES],
        *[F.col(c).alias(f"start_{c}") for c in carry],
    )
    lo = F.floor((F.unix_millis("start_time") - F.lit(params.window_ms)) / F.lit(width))
    hi = F.floor((F.unix_millis("start_time") + F.lit(params.window_ms)) / F.lit(width))
    starts = starts.withColumn("bucket", F.explode(F.sequence(lo, hi)))
    others = keyed.where(~F.col("is_start")).select(
        F.col("id"),
        *[F.col(c).alias(f"other_{_short(c)}") for c in _SIDES],
        *[F.col(c).alias(f"other_{c}") for c in carry],
    ).withColumn("bucket", _bucket(F.col("other_time"), width))
    pairs = others.join(
        starts,
        on=(others["id"] == starts["id"]) & (others["bucket"] == starts["bucket"])
        & within_window(others["other_time"], starts["start_time"], params.window_ms),
        how="inner",
    )
    return pairs.select(
        others["id"].alias("id"),
        "other_partition", "other_offset", "other_time",
        "start_partition", "start_offset", "start_time",
        position_before(("other_time", "other_partition", "other_offset", *[f"other_{c}" for c in extra_pos]),
                        ("start_time", "start_partition", "start_offset", *[f"start_{c}" for c in extra_pos])
                        ).alias("other_first"),
        *[f"other_{c}" for c in carry],
        *[f"start_{c}" for c in carry],
    )


def _short(column: str) -> str:
    return "time" if column == "event_time" else column


def position_before(a: tuple[str, ...], b: tuple[str, ...]) -> Column:
    """Position ``a`` (event_time, partition, offset, ...) precedes position ``b``; nulls first."""
    return F.struct(*[F.col(c) for c in a]) < F.struct(*[F.col(c) for c in b])
