"""The stored index under stops, replays, late messages, new schemas and failed deliveries, on
made-up messages."""

import os
import random

import pytest
from pyspark.sql import functions as F

from builders import framed, messages, registry
from eventweave.params import FlowParams
from eventweave.plans.ingest import _decoded, ingest_messages
from eventweave.plans.recovery import recover_rejects, redecode_rejects
from eventweave.sinks import versions
from eventweave.streaming import indexer, replay

PARAMS = FlowParams(start_name="START")
SCHEMAS = {1: ["name", "bpiId", "timestamp"], 2: ["bpiId", "name", "note"]}
DAY = "2026-02-10 "


def rows_of(spark, path):
    """The stored documents as plain values."""
    return {(r.index_name[-10:], r.id): (r.latestUpdateTimestamp, r.relatedEvents[0])
            for r in indexer.read_index(spark, path).collect()}


BATCHES = [
    [(1, DAY + "10:00:00", framed(1, "start", "A", "t1")), (2, DAY + "10:05:00", framed(2, "A", "pack", "n1")),
     (3, DAY + "23:50:00", framed(1, "step", "B", "t3")), (4, DAY + "12:00:00", b"\x01"), (5, DAY + "12:00:00", None)],
    # A start after midnight meets the step before; message 2 comes again; an old start is late.
    [(6, "2026-02-11 00:10:00", framed(1, "START", "B", "t6")), (2, DAY + "10:05:00", framed(2, "A", "pack", "n1")),
     (7, DAY + "09:00:00", framed(1, "START", "C", None)), (4, DAY + "12:00:00", b"\x01")],
    # A late step changes a document of the day before.
    [(8, DAY + "09:10:00", framed(1, "step", "C", "t8")), (9, DAY + "10:04:00", framed(1, "step", "A", "t9"))],
]
STORED = {
    ("2026-02-10", "A"): (None, {"bpiId": "A", "name": "pack", "note": "n1"}),
    ("2026-02-11", "B"): ("t3", {"name": "step", "bpiId": "B", "timestamp": "t3"}),
    ("2026-02-10", "C"): ("t8", {"name": "step", "bpiId": "C", "timestamp": "t8"}),
}


def test_whole_documents_whatever_stops_the_writer(spark, tmp_path, monkeypatch):
    path, schemas = str(tmp_path / "index"), registry(spark, SCHEMAS)
    tables = indexer.open_index(spark, path)
    for stop in ("write", "publish"):
        # The writer stops at each of its steps in turn, and the batch is tried again.
        for step in range(3 if stop == "write" else 1):
            calls, real = [], getattr(versions.VersionedTables, stop)

            def stopping(self, *args, **kwargs):
                calls.append(1)
                if len(calls) > step:
                    raise InterruptedError
                return real(self, *args, **kwargs)

            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(versions.VersionedTables, stop, stopping)
                indexer.store_messages(tables, messages(spark, BATCHES[0]), schemas, 0, PARAMS)
            assert tables.current().number == 0
    for batch, rows in enumerate(BATCHES):
        indexer.store_messages(tables, messages(spark, rows), schemas, batch, PARAMS)
        version = tables.current()
        indexer.store_messages(tables, messages(spark, rows), schemas, batch, PARAMS)  # a replay
        assert tables.current() == version
    assert rows_of(spark, path) == STORED
    assert sorted(r.offset for r in tables.read("events").collect()) == [1, 2, 3, 6, 7, 8, 9]
    assert sorted((r.offset, r.reason) for r in tables.read("rejects").collect()) == [(4, "bad_header"), (5, "null_value")]


def test_schemas_registered_later(spark, tmp_path):
    path = str(tmp_path / "index")
    tables = indexer.open_index(spark, path)
    indexer.store_messages(tables, messages(spark, BATCHES[0]), registry(spark, {1: SCHEMAS[1]}), 0, PARAMS)
    assert ("2026-02-10", "A") in rows_of(spark, path)
    indexer.store_messages(tables, messages(spark, BATCHES[1]), registry(spark, {1: SCHEMAS[1]}), 1, PARAMS)
    assert {r.offset for r in tables.read("rejects").where("reason = 'unknown_schema'").collect()} == {2}
    # The next batch finds the schema, and with it the message that had to wait.
    indexer.store_messages(tables, messages(spark, BATCHES[2]), registry(spark, SCHEMAS), 2, PARAMS)
    assert rows_of(spark, path) == STORED
    assert {r.offset for r in tables.read("rejects").collect()} == {4, 5}
    assert {r.status for r in recover_rejects(tables, registry(spark, SCHEMAS), PARAMS).collect()} == set()


def test_compacted_tables_hold_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGED_FOLDERS", 2)
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 2)
    path = str(tmp_path / "index")
    tables = indexer.open_index(spark, path)
    rows = [row for batch in BATCHES for row in batch]
    random.Random(2).shuffle(rows)
    for batch in range(0, len(rows), 3):
        indexer.store_messages(tables, messages(spark, rows[batch:batch + 3]), registry(spark, SCHEMAS), batch, PARAMS)
    assert rows_of(spark, path) == STORED
    folders = tables.current().folders
    assert all(len(found) < 4 for found in folders.values())
    assert len(os.listdir(tmp_path / "index" / "events")) < 5
    assert len([f for f in os.listdir(tmp_path / "index" / "versions") if f.endswith(".json")]) == 2


def test_deliveries_go_on_until_confirmed(spark, tmp_path):
    tables, log = indexer.open_index(spark, str(tmp_path / "index")), tmp_path / "sent"

    def deliver(refused):
        file = str(log)

        def sender():
            """A made-up search engine that refuses one id, leaves out the last answer of its
            first request, and keeps what it accepts in a file."""
            calls = []

            def send(payload: str) -> dict:
                ids = [line.split('"_id": "')[1].split('"')[0] for line in payload.splitlines()[::2]]
                calls.append(ids)
                with open(file, "a") as out:
                    out.write("".join(f"{i}\n" for i in ids if i != refused))
                items = [{"index": {"status": 503 if i == refused else 409 if i == "A" else 200}} for i in ids]
                return {"items": items[:-1] if len(calls) == 1 and len(ids) > 1 else items}
            return send

        log.write_text("")
        return indexer.deliver_changes(tables, sender), set(log.read_text().split())

    indexer.store_messages(tables, messages(spark, BATCHES[0] + BATCHES[1]), registry(spark, SCHEMAS), 0, PARAMS)
    assert deliver("B") == (1, {"A", "C"})
    assert deliver("B") == (1, set())
    indexer.store_messages(tables, messages(spark, BATCHES[2]), registry(spark, SCHEMAS), 1, PARAMS)
    assert deliver("none") == (0, {"B", "C"})
    assert deliver("none") == (0, set())


def test_stream_equals_the_batch_job(spark, odd):
    from eventweave.plans.ingest import ingest_and_correlate

    columns = ["index_name", "id", "latestUpdateTimestamp", "startEventAdded"]
    streamed, expected = replay.stream_topic_to_index(spark, odd).cache(), ingest_and_correlate(spark, odd)
    assert sorted(map(str, streamed.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    assert streamed.where(F.size("relatedEvents") != 1).count() == 0


def test_recovered_rejects_complete_the_events(spark, odd):
    found = redecode_rejects(spark, odd).cache()
    outcomes = {(r.partition, r.offset): r.status for r in _decoded(spark, odd).select("partition", "offset", "status").collect()}
    assert {r.status for r in found.select("status").distinct().collect()} >= {"recovered", "unknown_schema"}
    for row in found.collect():
        assert row.status == (outcomes[row.partition, row.offset] or "recovered")
    columns = ["partition", "offset", "event_time", "name", "bpiId", "timestamp", "schema_id"]
    recovered = found.where("status = 'recovered'").select(columns)
    assert recovered.exceptAll(ingest_messages(spark, odd).select(columns)).count() == 0
