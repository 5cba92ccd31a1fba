"""Ordered merges, the ledger-guarded flush, and the index upsert."""

import datetime as dt

from eventweave.operators.sessions import merge_ordered
from eventweave.plans.index import flushed_index, kept_sessions
from eventweave.sinks.index_table import upsert

T0 = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)
DOC = "index_name string, id string, latestUpdateTimestamp string, startEventAdded boolean, " \
      "relatedEvents array<map<string,string>>, write_time timestamp, write_id bigint"


def ev(n):
    return {"offset": str(n)}


def merge(spark, docs):
    rows = [("i", d[0], d[1], d[2], [ev(n) for n in d[3]], T0 + dt.timedelta(seconds=k), k)
            for k, d in enumerate(docs)]
    out = merge_ordered(spark.createDataFrame(rows, DOC), ["index_name", "id"], ["write_time", "write_id"]).first()
    return out.id, out.latestUpdateTimestamp, out.startEventAdded, [int(e["offset"]) for e in out.relatedEvents]


def test_merge_keeps_left_timestamp_and_ors_flag(spark):
    assert merge(spark, [("A", "t1", False, [1]), ("A", "t2", True, [2, 3])]) == ("A", "t1", True, [1, 2, 3])


def test_merge_keeps_null_left_timestamp(spark):
    assert merge(spark, [("A", None, False, [1]), ("A", "t2", False, [2])]) == ("A", None, False, [1, 2])


def test_merge_keeps_duplicates_in_write_order(spark):
    docs = [("A", "t3", False, [3]), ("A", "t1", False, [1, 1]), ("A", "t2", False, [2])]
    rows = [("i", d[0], d[1], d[2], [ev(n) for n in d[3]], T0 + dt.timedelta(seconds=s), s)
            for d, s in zip(docs, [30, 10, 20])]
    out = merge_ordered(spark.createDataFrame(rows, DOC), ["index_name", "id"], ["write_time", "write_id"]).first()
    assert [int(e["offset"]) for e in out.relatedEvents] == [1, 1, 2, 3] and out.latestUpdateTimestamp == "t1"


BUF = "batch_id bigint, id string, session_start timestamp, session_end timestamp, latestUpdateTimestamp string, " \
      "startEventAdded boolean, relatedEvents array<map<string,string>>"
MARKS = "batch_id bigint, id string, marked_at timestamp"


def buffer(spark, rows):
    return spark.createDataFrame([(b, i, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1), None, False,
                                   [ev(n) for n in evs]) for b, i, m, evs in rows], BUF)


def test_flush_forgets_between_passes(spark):
    buf = buffer(spark, [(0, "A", 0, [1, 2]), (1, "A", 5, [3])])
    kept = kept_sessions(buf, spark.createDataFrame([], MARKS))
    assert kept.count() == 2
    final = flushed_index(kept).first()
    assert final.batch_id == 1 and final.n_events == 1


def test_retried_flush_skips_marked_keys(spark):
    buf = buffer(spark, [(0, "A", 0, [1]), (0, "B", 0, [2])])
    marks = spark.createDataFrame([(0, "A", T0)], MARKS)
    assert [r.id for r in kept_sessions(buf, marks).collect()] == ["B"]


def test_marks_of_other_passes_do_not_count(spark):
    buf = buffer(spark, [(1, "A", 0, [1])])
    marks = spark.createDataFrame([(0, "A", T0), (0, "A", T0 + dt.timedelta(seconds=1))], MARKS)
    assert [r.id for r in kept_sessions(buf, marks).collect()] == ["A"]


def test_upsert_never_regresses_and_replay_is_a_no_op(spark):
    docs = [("i", "A", "new", False, [ev(2)], T0 + dt.timedelta(hours=1), 2),
            ("i", "B", "b", False, [ev(3)], T0, 3)]
    existing = spark.createDataFrame(docs, DOC)
    late = spark.createDataFrame([("i", "A", "old", False, [ev(1)], T0, 1)], DOC)
    fields = ["write_id", "write_time", "latestUpdateTimestamp", "startEventAdded", "relatedEvents"]
    once = upsert(existing, late, ["index_name", "id"], ["write_time", "write_id"], fields)
    got = {r.id: (r.latestUpdateTimestamp, r.from_batch) for r in once.collect()}
    assert got == {"A": ("new", False), "B": ("b", False)}
    same = upsert(existing, existing, ["index_name", "id"], ["write_time", "write_id"], fields)
    assert {r.id: r.from_batch for r in same.collect()} == {"A": False, "B": False}
