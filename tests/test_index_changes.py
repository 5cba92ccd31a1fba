"""Flushes into stored indices, increments, drift and step transitions, on small tables the
tests write, with results worked out by hand or by plain Python."""

import datetime as dt
import os

import pytest

from builders import events, ts
from compare import spark_rows
from eventweave.operators.messages import message_table
from eventweave.params import FlowParams
from eventweave.plans import correlation, index
from eventweave.plans.events import step_transitions_df
from eventweave.plans.jobs import run_flush
from eventweave.sources.tables import PROCESSED_KEYS, SESSION_BUFFER
from eventweave.streaming import flow
from test_streaming import stream_of, write_file

PARAMS = FlowParams(start_name="START")


def write_buffer(spark, folder, sessions):
    """Buffered sessions of (pass, id, minute, event numbers), and an empty ledger."""
    rows = []
    for batch, key, minute, numbers in sessions:
        at = ts("2026-02-10 10:00:00") + dt.timedelta(minutes=minute)
        values = {"batch_id": batch, "id": key, "session_start": at, "session_end": at, "latestUpdateTimestamp": None,
                  "startEventAdded": False, "relatedEvents": [{"offset": str(n)} for n in numbers]}
        rows.append(tuple(values[name] for name in SESSION_BUFFER.names))
    spark.createDataFrame(rows, SESSION_BUFFER).write.mode("overwrite").parquet(os.path.join(folder, "session_buffer.parquet"))
    spark.createDataFrame([], PROCESSED_KEYS).write.mode("overwrite").parquet(os.path.join(folder, "processed_keys.parquet"))


def test_a_later_flush_keeps_what_is_stored(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "index")
    write_buffer(spark, base, [(0, "A", 0, [1, 2]), (0, "B", 1, [3])])
    run_flush(spark, base, out)
    write_buffer(spark, base, [(1, "C", 5, [4]), (2, "B", 6, [5, 6])])
    for _ in range(2):
        found = {r.id: [e["offset"] for e in r.relatedEvents] for r in run_flush(spark, base, out).collect()}
        assert found == {"A": ["1", "2"], "B": ["5", "6"], "C": ["4"]}


def test_flush_into_stored_index_loses_no_document(spark, odd):
    after = {(r.index_name, r.id): r for r in index.flush_into_stored_index(spark, odd).collect()}
    before = {(r.index_name, r.id): r for r in index.latest_documents(spark, odd).collect()}
    flushed = {(r.index_name, r.id): r.batch_id for r in index.flush_buffer_to_index(spark, odd).collect()}
    assert set(after) == set(before) | set(flushed)
    for key, row in after.items():
        assert row.batch_id == flushed.get(key)
        assert key in flushed or row.relatedEvents == before[key].relatedEvents


def test_increment_turns_the_index_before_into_the_one_after(spark, odd):
    cutoff = "2026-02-16T12:00:00Z"
    raw = correlation.read_table(spark, odd, "process_events")
    earlier = message_table(raw.where(raw.arrival_time < dt.datetime(2026, 2, 16, 12, tzinfo=dt.timezone.utc)))
    documents = {(r.index_name, r.id): tuple(r) for r in
                 correlation.backfill_documents(earlier).select(*correlation.DOCUMENT_COLUMNS).collect()}
    for row in correlation.correlate_increment(spark, odd, cutoff).collect():
        assert (row.change == "replaced") == ((row.index_name, row.id) in documents)
        documents[row.index_name, row.id] = tuple(row)[:-1]
    assert set(documents.values()) == {tuple(r) for r in correlation.correlate_backfill(spark, odd).collect()}


def test_drift_accounts_for_every_document(spark, odd):
    drift = {(r.index_name, r.id): r for r in index.index_drift(spark, odd).collect()}
    expected = {(r.index_name, r.id): r.latestUpdateTimestamp for r in correlation.correlate_backfill(spark, odd).collect()}
    stored = {(r.index_name, r.id): r.latestUpdateTimestamp for r in index.latest_documents(spark, odd).collect()}
    for key in expected.keys() | stored.keys():
        status = ("missing" if key not in stored else "unexpected" if key not in expected
                  else "stale" if expected[key] != stored[key] else None)
        assert (drift[key].status if key in drift else None) == status


def test_step_transitions(spark):
    day = "2026-02-10 "
    table = events(spark, [(0, 1, "A", "START", day + "10:00:00"), (0, 2, "A", "pack", day + "10:20:00"),
                           (0, 3, "A", "pack", day + "12:20:00"), (1, 9, "A", None, day + "12:20:00"),
                           (0, 4, "B", "START", day + "23:59:00"), (0, 5, "B", "pack", "2026-02-11 00:01:00"),
                           (0, 6, None, "pack", day + "10:00:00"), (0, 7, "C", "START", day + "10:00:00")])
    found = {(r.from_name, r.to_name): tuple(r)[2:] for r in step_transitions_df(message_table(table, PARAMS)).collect()}
    minute = 60_000
    assert found == {("START", "pack"): (2, 2, 11 * minute, 20 * minute), ("pack", "pack"): (1, 1, 120 * minute, 120 * minute),
                     ("pack", None): (1, 1, 0, 0)}


def test_progress_covers_more_batches_than_spark_keeps(spark, tmp_path):
    src = str(tmp_path / "src")
    for i in range(5):
        write_file(events(spark, [(0, 10 * i + 1, "A", "step", f"2026-02-{10 + i} 12:00:00"),
                                  (0, 10 * i + 2, "B", "START", "2026-02-01 00:00:00")]), src, f"b{i}", 1_000 + i)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
        flow.stream_pairs(stream_of(spark, src), run, PARAMS)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(run.query.recentProgress) <= 2 < run.progress["batches"]
    assert run.progress["rows_read"] == 20 and run.dropped_late_rows >= 3


def test_repeats_within_a_flush_pass_count_once(spark, tmp_path):
    rows = [(0, 1, "A", "START", "2026-02-10 10:00:00"), (0, 1, "A", "START", "2026-02-10 10:00:00", "2026-02-10 11:00:00"),
            (0, 2, "A", "step", "2026-02-10 10:05:00")]
    flow.flush_sessions_batch(flow.flush_input(events(spark, rows), PARAMS), 0, str(tmp_path), PARAMS)
    assert [r.n_events for r in flow.read_flushed_index(spark, str(tmp_path)).collect()] == [2]
