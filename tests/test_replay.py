"""Tables replayed as streams."""

import os

from builders import events
from eventweave.sources.tables import read_table
from eventweave.streaming import flow, replay


def test_progress_counts_every_row_once(spark, odd):
    rows = {r.job: r for r in replay.stream_progress(spark, odd).collect()}
    assert len(rows) == 4
    total = read_table(spark, odd, "process_events").count()
    for row in rows.values():
        assert row.n_rows == total and 1 <= row.n_batches <= replay.FILES and row.busy_seconds > 0
    assert rows["stream_start_documents"].peak_state_rows == 0 < rows["stream_correlate"].peak_state_rows


def test_batches_follow_the_order(spark, odd, tmp_path):
    table = read_table(spark, odd, "process_events").select("partition", "offset", "arrival_time")
    stream = replay.as_stream(table, str(tmp_path), ["arrival_time"], files=4)
    seen = []

    def look(batch, _):
        seen.append(batch.selectExpr("min(arrival_time)", "max(arrival_time)", "count(*)").first())

    stream.writeStream.foreachBatch(look).trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 4 and sum(x[2] for x in seen) == table.count()
    assert all(a[1] <= b[0] for a, b in zip(seen, seen[1:]))


def test_large_ranges_are_kept_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "FILE_ROWS", 100)
    monkeypatch.setattr(replay, "BATCH_ROWS", 500)
    stream = replay.as_stream(spark.range(3000), str(tmp_path), ["id"], files=4)
    seen = []

    def look(batch, _):
        seen.append(batch.selectExpr("min(id)", "max(id)", "count(*)").first())

    stream.writeStream.foreachBatch(look).trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 6 and sum(x[2] for x in seen) == 3000
    assert all(a[1] < b[0] for a, b in zip(seen, seen[1:]))
    files = spark.read.parquet(str(tmp_path / "source")).groupBy("_metadata.file_name").count().collect()
    assert len(files) == 30 and max(r["count"] for r in files) < 200


def test_state_has_few_partitions(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        rows = events(spark, [(0, 1, "A", "PROCESS_START", "2024-01-01 12:00:00"), (0, 2, "A", "step", "2024-01-01 12:01:00")])
        stream = replay.as_stream(rows, str(tmp_path), ["arrival_time"], files=1)
        run = flow.StreamRun(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        with replay.state_partitions(spark):
            flow.stream_pairs(stream, run)
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, usual)
    assert flow.read_pairs(spark, run.output).count() == 1
    partitions = [x for x in os.listdir(tmp_path / "checkpoint" / "state" / "0") if x.isdigit()]
    assert len(partitions) == max(spark.sparkContext.defaultParallelism, replay.BATCH_ROWS // replay.FILE_ROWS)
