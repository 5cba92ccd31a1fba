"""Final documents and their updates against a pass over all writes, on made-up messages
crowded into few windows."""

import datetime as dt
import random

import pytest

from builders import events
from eventweave.operators.correlate import correlate
from eventweave.operators.documents import latest_starts
from eventweave.operators.increment import affected_documents
from eventweave.operators.messages import message_table
from eventweave.params import FlowParams
from eventweave.sources.tables import PROCESS_EVENTS
from eventweave.plans.correlation import backfill_documents, changed_documents, reindex_day_df

WINDOW = dt.timedelta(minutes=40)
PARAMS = FlowParams(start_name="START")


def crowded(seed: int, n: int):
    """Messages around one midnight and one noon, so that thousands share a window, some of
    them at the same instant or exactly one window apart."""
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        base = rng.choice([dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 10, 12), dt.datetime(2026, 2, 12)])
        time = base + dt.timedelta(minutes=rng.randrange(-45, 46), milliseconds=rng.choice([0, 0, 1, 999]))
        name = "start" if rng.random() < 0.4 else "step"
        arrival = time + dt.timedelta(hours=rng.choice([0, 0, 0, 9, 60]))
        rows.append((rng.randrange(3), offset, rng.choice(["hot", "hot", "A", "B", "", None]), name,
                     str(time), str(arrival)))
    return rows


def expected(rows):
    """(day, id) -> (phase, event offset, start offset) of the last write."""
    last = {}
    for part, offset, key, name, time, *_ in rows:
        if key is None:
            continue
        me = (dt.datetime.fromisoformat(time), part, offset)
        writes = [(0, me, offset, offset)] if name == "start" else []
        for part2, offset2, key2, name2, time2, *_ in rows:
            you = (dt.datetime.fromisoformat(time2), part2, offset2)
            if key2 == key and name2 != name and you < me and me[0] - you[0] <= WINDOW:
                writes.append((1, you, *((offset2, offset) if name == "start" else (offset, offset2))))
        if writes:
            phase, partner, event, start = max(writes)
            slot = last.get((str(me[0].date()), key))
            if slot is None or (me, phase, partner) > slot[0]:
                last[str(me[0].date()), key] = ((me, phase, partner), (phase, event, start))
    return {key: found for key, (_, found) in last.items()}


def found(documents):
    return {(r.index_name.removeprefix(PARAMS.index_prefix), r.id): (r.phase, r.event_offset, r.start_offset)
            for r in documents.collect()}


@pytest.mark.parametrize("seed,n", [(1, 1500), (2, 40), (3, 12), (4, 12), (5, 5)])
def test_last_writes_equal_a_pass_over_all(spark, seed, n):
    rows = crowded(seed, n)
    messages = message_table(events(spark, rows), PARAMS).cache()
    documents = backfill_documents(messages, PARAMS)
    assert found(documents) == expected(rows)
    day = reindex_day_df(messages, "2026-02-10", PARAMS)
    assert found(day) == {k: v for k, v in expected(rows).items() if k[0] == "2026-02-10"}


def test_joined_rows_grow_with_the_events(spark):
    for n in (500, 2000):
        messages = message_table(events(spark, crowded(7, n)), PARAMS).cache()
        others = messages.where("not is_start and id is not null").count()
        assert correlate(messages, PARAMS, starts=latest_starts(messages)).count() <= 3 * others
        assert correlate(messages, PARAMS).count() > n * n / 200


@pytest.mark.parametrize("seed", range(4))
def test_changes_turn_the_old_documents_into_the_new(spark, seed):
    rows = crowded(seed, 60)
    cutoff = "2026-02-11 12:00:00"
    # Some messages are delivered again after the cutoff, which changes nothing.
    table = events(spark, rows + [(*r[:5], "2026-02-13 00:00:00") for r in rows[::5] if r[5] < cutoff]).cache()
    documents = expected([r for r in rows if r[5] < cutoff])
    changed = changed_documents(table, cutoff.replace(" ", "T") + "Z", PARAMS)
    for row in changed.collect():
        key = (row.index_name.removeprefix(PARAMS.index_prefix), row.id)
        value = (row.phase, row.event_offset, row.start_offset)
        assert row.change == ("replaced" if key in documents else "new") and documents.get(key) != value
        documents[key] = value
    assert documents == expected(rows)


def test_content_of_the_first_delivery_counts(spark):
    """A made-up later delivery with another time and name must not move its event."""
    rows = [(0, 1, "A", "start", "2026-02-08 10:00:00", "2026-02-08 10:00:00"),
            (0, 1, "A", "step", "2026-02-10 10:00:00", "2026-02-12 10:00:00"),
            (0, 2, "A", "start", "2026-02-10 10:10:00", "2026-02-12 11:00:00")]
    changed = changed_documents(events(spark, rows), "2026-02-11T00:00:00Z", PARAMS).collect()
    assert [(r.index_name[-10:], r.phase, r.event_offset) for r in changed] == [("2026-02-10", 0, 2)]


def test_increments_scan_no_history_for_the_joins(spark, tmp_path):
    path = str(tmp_path / "events.parquet")
    events(spark, crowded(1, 60)).write.parquet(path)
    changed = changed_documents(spark.read.schema(PROCESS_EVENTS).parquet(path), "2026-02-11T12:00:00Z", PARAMS)
    assert "FileScan" not in changed._jdf.queryExecution().executedPlan().toString()


def test_only_touched_documents_are_affected(spark):
    rows = [(0, 1, "A", "step", "2026-02-10 23:30:00"), (0, 2, "B", "start", "2026-02-10 10:00:00"),
            (0, 3, None, "step", "2026-02-10 10:00:00")]
    touched = affected_documents(message_table(events(spark, rows), PARAMS), PARAMS).collect()
    assert sorted((r.id, str(r.day)) for r in touched) == [("A", "2026-02-10"), ("A", "2026-02-11"), ("B", "2026-02-10")]
