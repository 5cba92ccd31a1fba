"""Streaming jobs on event files the tests write: late rows, restarts and replays."""

import os

from pyspark.sql import functions as F

from builders import events
from compare import spark_rows
from eventweave.operators.messages import message_table
from eventweave.params import FlowParams
from eventweave.plans.correlation import backfill_documents
from eventweave.operators.documents import DOCUMENT_COLUMNS
from eventweave.sources.tables import PROCESS_EVENTS
from eventweave.streaming import flow

PARAMS = FlowParams(start_name="START")


def write_file(df, folder, name, mtime):
    """One parquet file per micro-batch, read in modification-time order."""
    tmp = folder + "_" + name
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    with open(os.path.join(tmp, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (mtime, mtime))


def stream_of(spark, folder):
    return spark.readStream.schema(PROCESS_EVENTS).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_events_are_dropped_by_the_watermark(spark, tmp_path):
    src = str(tmp_path / "src")
    day = "2024-01-01 "
    write_file(events(spark, [(0, 1, "K", "START", day + "10:00:00"), (0, 2, "M", "START", day + "11:30:00"),
                              (0, 3, "L", "START", day + "11:50:00"), (0, 4, "Z", "START", day + "12:00:00"),
                              (0, 5, "Y", "step", day + "12:00:00")]), src, "b1", 1_000)
    write_file(events(spark, [(0, 6, "Y", "step", day + "12:00:00")]), src, "b2", 2_000)
    write_file(events(spark, [(0, 7, "L", "step", day + "11:30:00"), (0, 8, "M", "step", day + "11:00:00"),
                              (0, 9, "K", "step", day + "10:10:00")]), src, "b3", 3_000)
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    flow.stream_pairs(stream_of(spark, src), run, PARAMS)
    pairs = {(r.other_offset, r.start_offset) for r in flow.read_pairs(spark, run.output).collect()}
    assert pairs == {(7, 3)}
    assert run.dropped_late_rows == 2
    # Both sides of the join scan the source, so its 9 rows are read twice.
    assert run.progress["batches"] == 3 and run.progress["rows_read"] == 18
    assert run.progress["peak_state_rows"] > 0 and run.progress["dropped_late_rows"] == 2
    assert not run.query.isActive


def test_late_starts_are_still_written(spark, tmp_path):
    src = str(tmp_path / "src")
    write_file(events(spark, [(0, 1, "A", "step", "2024-01-01 12:00:00")]), src, "b1", 1_000)
    write_file(events(spark, [(0, 2, "B", "step", "2024-01-01 12:01:00")]), src, "b2", 2_000)
    write_file(events(spark, [(0, 3, "C", "START", "2024-01-01 08:00:00")]), src, "b3", 3_000)
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    flow.stream_start_documents(stream_of(spark, src), run, PARAMS)
    assert [r.event_offset for r in flow.read_start_documents(spark, run.output).collect()] == [3]


def _staged(spark, sf_dir, folder, n=6):
    table = spark.read.schema(PROCESS_EVENTS).parquet(os.path.join(sf_dir, "process_events.parquet"))
    ordered = table.withColumn("_k", F.unix_micros("arrival_time"))
    cuts = ordered.approxQuantile("_k", [i / n for i in range(1, n)], 0.0)
    edges = [None, *cuts, None]
    for i in range(n):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_k") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_k") < edges[i + 1])
        write_file(part.drop("_k"), folder, f"b{i}", 1_000 + i)


def test_restart_gives_the_same_index_as_one_run(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    all_files = str(tmp_path / "all")
    _staged(spark, sf, all_files)
    whole = flow.StreamRun(str(tmp_path / "whole"), str(tmp_path / "cp_whole"))
    flow.stream_documents(stream_of(spark, all_files), whole)

    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    names = sorted(os.listdir(all_files), key=lambda f: os.path.getmtime(os.path.join(all_files, f)))
    for name in names[:3]:
        os.link(os.path.join(all_files, name), os.path.join(partial, name))
    resumed = flow.StreamRun(str(tmp_path / "resumed"), str(tmp_path / "cp_resumed"))
    flow.stream_documents(stream_of(spark, partial), resumed)
    for name in names[3:]:
        os.link(os.path.join(all_files, name), os.path.join(partial, name))
    flow.stream_documents(stream_of(spark, partial), resumed)
    # A replayed batch rewrites its own folder and changes nothing.
    flow.stream_documents(stream_of(spark, partial), resumed)

    a = spark_rows(flow.read_documents(spark, whole.output))
    b = spark_rows(flow.read_documents(spark, resumed.output))
    assert a == b
    batch = spark_rows(backfill_documents(message_table(spark.read.schema(PROCESS_EVENTS).parquet(
        os.path.join(sf, "process_events.parquet")))).select(*DOCUMENT_COLUMNS))
    late_ids = {r.id for r in message_table(spark.read.schema(PROCESS_EVENTS).parquet(
        os.path.join(sf, "process_events.parquet"))).where(
        F.unix_micros("arrival_time") - F.unix_micros("event_time") > 40 * 60 * 1_000_000).collect()}
    differing = {row[1] for row in (a - batch) + (batch - a)}
    assert differing <= late_ids


def test_session_flush_stream_marks_the_ledger(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    src = str(tmp_path / "src")
    _staged(spark, sf, src, n=3)
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    flow.stream_session_flush(stream_of(spark, src), run, every=None)
    index = spark_rows(flow.read_flushed_index(spark, run.output))
    ledger = spark.read.parquet(os.path.join(run.output, "ledger"))
    n_marks = ledger.count()
    assert index and ledger.groupBy("batch_id", "id").count().where("count > 1").count() == 0
    # Retrying the first pass writes nothing twice and loses nothing.
    first = min(os.listdir(src), key=lambda f: os.path.getmtime(os.path.join(src, f)))
    retry = flow.flush_input(spark.read.schema(PROCESS_EVENTS).parquet(os.path.join(src, first)))
    flow.flush_sessions_batch(retry, 0, run.output)
    assert spark.read.parquet(os.path.join(run.output, "ledger")).count() == n_marks
    assert spark_rows(flow.read_flushed_index(spark, run.output)) == index


def test_messages_flushed_once_with_their_events(spark, tmp_path):
    """Made-up passes: the second repeats a message of the first, with a session of its own if
    it counted again; the third brings an event far older than all others."""
    src, day = str(tmp_path / "src"), "2026-02-10 "
    passes = [
        [(0, 2, "A", "pack", day + "10:05:00"), (0, 1, "A", "START", day + "10:00:00"), (1, 1, "B", "step", day + "10:00:00")],
        [(0, 1, "A", "START", day + "10:00:00", day + "18:00:00"), (0, 70_000_000, "C", "step", day + "11:00:00")],
        [(0, 3, "D", None, "2026-02-01 10:00:00"), (0, 3, "D", "later copy", "2026-02-01 10:00:00", day + "20:00:00")],
    ]
    for i, rows in enumerate(passes):
        write_file(events(spark, rows), src, f"p{i}", 1_000 + i)
        # Each pass is a run of its own, so the memory of earlier ones comes from the checkpoint.
        run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
        flow.stream_session_flush(stream_of(spark, src), run, PARAMS, every=None)
    found = {r.id: r for r in flow.read_flushed_documents(spark, run.output).collect()}
    assert {i: [e["name"] for e in r.relatedEvents] for i, r in found.items()} == {
        "A": ["START", "pack"], "B": ["step"], "C": ["step"], "D": [None]}
    assert found["A"].startEventAdded and found["A"].relatedEvents[1]["bpiId"] == "A"
    assert set(found["A"].relatedEvents[0]) == set(PROCESS_EVENTS["payload"].dataType.names)


def _topic_files(spark, odd, folder, n_files=3):
    """The odd topic laid out as ``n_files`` message files in broker-time order."""
    from eventweave.sources.tables import read_table

    msgs = read_table(spark, odd, "topic_messages")
    ordered = msgs.repartitionByRange(n_files, "timestamp", "partition", "offset").sortWithinPartitions(
        "timestamp", "partition", "offset")
    staged = folder + "_all"
    ordered.write.mode("overwrite").parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet"))
    return staged, parts


def _copy_part(staged, part, folder, mtime):
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, part)
    with open(os.path.join(staged, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (mtime, mtime))


def _messages_stream(spark, folder):
    from eventweave.sources.tables import TOPIC_MESSAGES

    return spark.readStream.schema(TOPIC_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_ingest_resumes_and_equals_batch_ingest(spark, odd, tmp_path):
    """Stopped after part of the topic and started again on the rest, the stream ends
    with exactly the batch ingest's typed events and rejects."""
    from eventweave.plans import ingest
    from eventweave.sources.tables import read_table

    staged, parts = _topic_files(spark, odd, str(tmp_path / "topic"))
    src = str(tmp_path / "src")
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    schemas = read_table(spark, odd, "writer_schemas")
    for i, part in enumerate(parts[:-1]):
        _copy_part(staged, part, src, 1_000 + i)
    flow.stream_ingest(_messages_stream(spark, src), schemas, run)
    _copy_part(staged, parts[-1], src, 9_000)
    flow.stream_ingest(_messages_stream(spark, src), schemas, run)
    streamed, bad = flow.read_ingested(spark, run.output)
    assert spark_rows(streamed.select(*ingest.TYPED_COLUMNS)) == spark_rows(ingest.ingest_messages(spark, odd))
    batch = ingest.rejects(ingest._decoded(spark, odd))
    assert spark_rows(bad.select(*batch.columns)) == spark_rows(batch)


def test_live_service_names_indices_by_write_date(spark, odd, tmp_path):
    """Every live document goes to the index of the day it was written, and the service
    documents exactly the process instances the batch flow documents."""
    import datetime as dt

    from eventweave.plans import ingest
    from eventweave.sources.tables import read_table

    staged, parts = _topic_files(spark, odd, str(tmp_path / "topic"))
    src = str(tmp_path / "src")
    for i, part in enumerate(parts):
        _copy_part(staged, part, src, 1_000 + i)
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    before = dt.datetime.now(dt.timezone.utc).date()
    flow.live_documents(_messages_stream(spark, src), read_table(spark, odd, "writer_schemas"), run)
    after = dt.datetime.now(dt.timezone.utc).date()
    docs = flow.read_live_documents(spark, run.output).collect()
    assert {d.index_name for d in docs} <= {f"aggregated-info{day.isoformat()}" for day in (before, after)}
    batch_ids = {r.id for r in ingest.ingest_and_correlate(spark, odd).select("id").distinct().collect()}
    assert {d.id for d in docs} == batch_ids


def test_live_service_in_two_hops(spark, odd, tmp_path):
    """Decoding once into the typed table and correlating from a stream of that table
    documents the same process instances as the one-query service."""
    import datetime as dt

    from eventweave.plans import ingest
    from eventweave.sources.tables import read_table

    staged, parts = _topic_files(spark, odd, str(tmp_path / "topic"))
    src = str(tmp_path / "src")
    for i, part in enumerate(parts):
        _copy_part(staged, part, src, 1_000 + i)
    decoded = flow.StreamRun(str(tmp_path / "typed"), str(tmp_path / "cp_typed"))
    flow.stream_ingest(_messages_stream(spark, src), read_table(spark, odd, "writer_schemas"), decoded)
    typed_dir = os.path.join(decoded.output, "events")
    typed = spark.readStream.schema(spark.read.parquet(typed_dir).schema).parquet(typed_dir)
    run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "cp"))
    before = dt.datetime.now(dt.timezone.utc).date()
    flow.live_correlate(typed, run)
    after = dt.datetime.now(dt.timezone.utc).date()
    docs = flow.read_live_documents(spark, run.output).collect()
    assert {d.index_name for d in docs} <= {f"aggregated-info{day.isoformat()}" for day in (before, after)}
    batch_ids = {r.id for r in ingest.ingest_and_correlate(spark, odd).select("id").distinct().collect()}
    assert {d.id for d in docs} == batch_ids
