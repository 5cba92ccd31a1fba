"""Counts of partners and the reports on them against all pairs, on made-up messages."""

import datetime as dt

import pytest

from builders import events
from eventweave.operators.matches import match_counts
from eventweave.operators.messages import message_table
from eventweave.params import FlowParams
from eventweave.plans import correlation, reports
from test_last_writes import crowded

PARAMS = FlowParams(start_name="START")
LENGTHS = [40 * 60_000, 60_000, 0, 300 * 60_000]


@pytest.mark.parametrize("seed,n", [(1, 700), (2, 30)])
def test_counts_equal_all_pairs(spark, seed, n):
    rows = [(p, o, key, name, dt.datetime.fromisoformat(t)) for p, o, key, name, t, _ in crowded(seed, n) if key is not None]
    messages = message_table(events(spark, crowded(seed, n)), PARAMS)
    found = {r.offset: (r.n_before, *r.n_matches) for r in match_counts(messages, PARAMS, LENGTHS).collect()}
    assert found.keys() == {r[1] for r in rows}
    for p, o, key, name, t in rows:
        partners = [(t2, p2, o2) for p2, o2, key2, name2, t2 in rows if key2 == key and name2 != name]
        counts = [sum(abs(x[0] - t) <= dt.timedelta(milliseconds=w) for x in partners) for w in LENGTHS]
        before = sum(x < (t, p, o) and t - x[0] <= dt.timedelta(minutes=40) for x in partners)
        assert found[o] == (before, *counts)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crowded")
    events(spark, [(*r[:3], "PROCESS_" + r[3], *r[4:]) for r in crowded(5, 400)]).write.parquet(str(path / "process_events.parquet"))
    return str(path)


def test_bucket_load_adds_up(spark, folder):
    load = {(r.id, r.bucket_start): r for r in reports.join_bucket_load(spark, folder).collect()}
    pairs = correlation.correlate_events(spark, folder).collect()
    per_bucket = {}
    width = dt.timedelta(minutes=40)

    def bucket(time):
        return time - (time - dt.datetime(2026, 1, 1)) % width

    for pair in pairs:
        key = (pair.id, bucket(pair.other_time))
        per_bucket[key] = per_bucket.get(key, 0) + 1
    assert {k: r.n_pairs for k, r in load.items() if r.n_pairs} == per_bucket
    messages = [m for m in correlation.messages_of(spark, folder).collect() if m.id is not None]
    assert sum(r.n_others + r.n_starts for r in load.values()) == len(messages)
    for (key, start), row in load.items():
        near = [m for m in messages if m.id == key and m.is_start and start - width <= m.event_time < start + 2 * width]
        assert row.n_near_starts == len(near) and row.n_pairs <= row.n_others * row.n_near_starts


def test_longer_windows_cover_more(spark, folder):
    rows = sorted(reports.window_coverage(spark, folder).collect())
    assert [r.window_minutes for r in rows] == [5, 10, 20, 40, 80, 160, 320]
    assert all(x <= y for a, b in zip(rows, rows[1:]) for x, y in zip(a[1:], b[1:]))
    assert rows[3].n_pairs == correlation.correlate_events(spark, folder).count()
    starts = correlation.start_documents(spark, folder).count()
    assert rows[3].n_matched_starts + reports.orphan_starts(spark, folder).count() == starts


def test_nothing_to_match(spark, tmp_path):
    events(spark, [(0, 1, None, "step", "2026-02-10 10:00:00")]).write.parquet(str(tmp_path / "process_events.parquet"))
    assert [tuple(r)[1:] for r in reports.window_coverage(spark, str(tmp_path)).collect()] == [(0, 0, 0)] * 7
    assert reports.join_bucket_load(spark, str(tmp_path)).count() == 0
