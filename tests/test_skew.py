"""A hot key holding a third of all rows: the bucketed window join and the cell-based
sessions must give exactly what a brute-force pass over the rows gives."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventweave.operators.correlate import correlate
from eventweave.operators.sessions import sessionize
from eventweave.params import FlowParams

PARAMS = FlowParams(start_name="START")
WINDOW = dt.timedelta(milliseconds=PARAMS.window_ms)
GAP = dt.timedelta(milliseconds=PARAMS.session_gap_ms)
ORIGIN = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

SCHEMA = StructType([
    StructField("id", StringType()), StructField("is_start", BooleanType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("event_time", TimestampType()), StructField("payload_ts", StringType()),
])


def skewed_rows(seed: int, n: int = 900):
    """A third of the rows on id "hot" spread over two days, the rest on 60 other ids and
    a few keyless rows; times in whole seconds so that many land exactly on window and
    bucket edges."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        r = rng.random()
        key = "hot" if r < 1 / 3 else (None if r < 0.36 else f"k{rng.randrange(60)}")
        if key == "hot" and rng.random() < 0.3 and rows:
            # Exactly one window (or one gap) after an earlier hot row: an inclusive edge.
            earlier = rng.choice([t for k, _, t in rows if k == "hot"] or [ORIGIN])
            t = earlier + (WINDOW if rng.random() < 0.5 else GAP + dt.timedelta(milliseconds=rng.choice([0, 1])))
        else:
            t = ORIGIN + dt.timedelta(seconds=rng.randrange(2 * 24 * 3600))
        rows.append((key, rng.random() < 0.15, t))
    return [(k, bool(s and k is not None), 0, i, t, t.isoformat()) for i, (k, s, t) in enumerate(rows)]


def brute_pairs(rows):
    starts = [r for r in rows if r[1]]
    return sorted((o[3], s[3]) for o in rows if o[0] is not None and not o[1]
                  for s in starts if s[0] == o[0] and abs(o[4] - s[4]) <= WINDOW)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("bucket_windows", [None, 1, 3])
def test_join_with_a_hot_key_equals_brute_force(spark, seed, bucket_windows):
    rows = skewed_rows(seed)
    messages = spark.createDataFrame(rows, SCHEMA)
    bucket_ms = bucket_windows * PARAMS.window_ms if bucket_windows else None
    pairs = correlate(messages, PARAMS, bucket_ms=bucket_ms)
    got = sorted((r.other_offset, r.start_offset) for r in pairs.collect())
    assert got == brute_pairs(rows)
    assert sum(1 for o, _ in got if rows[o][0] == "hot") > len(got) / 4


def brute_sessions(rows):
    by_key = {}
    for key, _, _, _, t, _ in rows:
        if key is not None:
            by_key.setdefault(key, []).append(t)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > GAP:
                out.append((key, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        out.append((key, start, prev, count))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_of_a_hot_key_equal_brute_force(spark, seed):
    rows = skewed_rows(seed)
    keyed = spark.createDataFrame(rows, SCHEMA).where(F.col("id").isNotNull())
    sessions = sessionize(keyed, ["id"], "event_time", PARAMS.session_gap_ms,
                          {"n_events": (F.count(F.lit(1)), "sum")})
    micros = sessions.select("id", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"),
                             "n_events")
    got = sorted(tuple(r) for r in micros.collect())

    def us(t):
        return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    expected = [(k, us(s), us(e), n) for k, s, e, n in brute_sessions(rows)]
    assert got == expected
    assert sum(1 for k, *_ in got if k == "hot") > 1
