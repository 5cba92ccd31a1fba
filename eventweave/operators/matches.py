"""How many partners each message has in the window join, without building the pairs.

The messages of a process are sorted by time with two marks for each message: where its
window begins and where it ends. Running counts at the marks give the number between them,
so the work grows with the messages and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweave.params import DEFAULT, FlowParams


def match_counts(messages: DataFrame, params: FlowParams = DEFAULT, windows_ms: Sequence[int] = ()) -> DataFrame:
    """Each message with an id, with the number of its partners in the window join.

    Partners are starts for other events and other events for starts. Output: partition,
    offset, id, is_start, event_time, ``n_before`` (partners at an earlier position, the pairs
    whose write this message triggers) and ``n_matches``, one count for each of ``windows_ms``
    (by default for the join window alone; ``n_before`` goes by the first).

    The marks and running counts of a process are cut into buckets of time. A message is
    counted in every bucket that a window around it touches, and asks in its own.
    """
    windows = list(windows_ms) or [params.window_ms]
    width, time = 2 * max(windows) * 1000, F.unix_micros("event_time")

    def row(bucket, at, rank: int, mark: int):
        return F.struct(bucket.alias("bucket"), at.alias("at"), F.lit(rank).alias("rank"), F.lit(mark).alias("mark"))

    # Mark 0 counts, 1 also is the message's own place, 2i + 2 and 2i + 3 bound the i-th window.
    own, reach = F.floor(time / width), max(windows) * 1000
    touched = F.sequence(F.floor((time - reach) / width), F.floor((time + reach) / width))
    rows = F.concat(
        F.transform(F.filter(touched, lambda b: b != own), lambda b: row(b, time, 1, 0)),
        F.array(row(own, time, 1, 1), *[row(own, time + sign * w * 1000, rank, 2 * i + mark) for i, w in enumerate(windows)
                                        for sign, rank, mark in ((-1, 0, 2), (1, 2, 3))]))
    key = ["id", "bucket", "partition", "offset", "event_time", "is_start"]
    marked = messages.where(F.col("id").isNotNull()).select(
        "partition", "offset", "id", "is_start", "event_time", F.explode(rows).alias("_r")).select("*", "_r.*")
    so_far = Window.partitionBy("id", "bucket").orderBy("at", "rank", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = F.col("mark") < 2
    partners = F.when(F.col("is_start"), F.count_if(counts & ~F.col("is_start")).over(so_far)).otherwise(
        F.count_if(counts & F.col("is_start")).over(so_far))

    def at(mark: int):
        return F.max(F.when(F.col("mark") == mark, F.col("partners")))

    # Rows of one message stay where the window sorted them, so this shuffles nothing.
    asked = marked.withColumn("partners", partners).where("mark > 0").groupBy(*key).agg(
        (at(1) - at(2)).alias("n_before"), F.array(*[at(2 * i + 3) - at(2 * i + 2) for i in range(len(windows))]).alias("n_matches"))
    return asked.drop("bucket")
