"""Jobs that write tables: reruns change nothing and every message lands once."""

import os

from pyspark.sql import functions as F

from compare import spark_rows
from eventweave.plans import correlation, index, ingest
from eventweave.plans.jobs import (
    run_audit,
    run_backfill,
    run_dedupe,
    run_deliveries,
    run_flush,
    run_increment,
    run_ingest,
    run_reindex_day,
)


def _files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(root, f)
                out[full] = os.path.getmtime(full)
    return out


def test_backfill_table_and_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "index")
    first = spark_rows(run_backfill(spark, sf001, out))
    again = spark_rows(run_backfill(spark, sf001, out))
    assert first == again
    table = spark.read.parquet(out)
    assert table.count() == correlation.correlate_backfill(spark, sf001).count()
    assert table.where(F.size("relatedEvents") != 1).count() == 0
    assert table.groupBy("index_name", "id").count().where("count > 1").count() == 0


def test_reindex_replaces_only_its_day(spark, sf001, tmp_path):
    out = str(tmp_path / "index")
    run_backfill(spark, sf001, out)
    before = spark_rows(spark.read.parquet(out))
    other = {f: t for f, t in _files(out).items() if "2026-02-10" not in f}
    run_reindex_day(spark, sf001, out, "2026-02-10")
    assert {f: t for f, t in _files(out).items() if "2026-02-10" not in f} == other
    assert spark_rows(spark.read.parquet(out)) == before


def test_increment_updates_the_stored_index_once(spark, sf001, tmp_path):
    out, cutoff = str(tmp_path / "index"), "2026-02-16T12:00:00Z"
    events = correlation.read_table(spark, sf001, "process_events")
    events.where(F.col("arrival_time") < F.to_timestamp(F.lit(cutoff))).write.parquet(str(tmp_path / "process_events.parquet"))
    run_backfill(spark, str(tmp_path), out)
    before = _files(out)
    changed = {r.index_name for r in correlation.correlate_increment(spark, sf001, cutoff).select("index_name").collect()}
    updated = spark_rows(run_increment(spark, sf001, out, cutoff))
    after = _files(out)
    untouched = {f: t for f, t in before.items() if not any(f"index_name={name}/" in f for name in changed)}
    assert changed and untouched and untouched.items() <= after.items()
    assert updated == spark_rows(run_backfill(spark, sf001, str(tmp_path / "whole")))
    assert spark_rows(run_increment(spark, sf001, out, cutoff)) == updated
    assert _files(out) == after


def test_dedupe_keeps_full_payload(spark, sf001, tmp_path):
    table = run_dedupe(spark, sf001, str(tmp_path / "d"))
    assert "payload" in table.columns
    assert table.count() == table.select("partition", "offset").distinct().count()


def test_ingest_every_message_once(spark, sf001, tmp_path):
    good, bad = run_ingest(spark, sf001, str(tmp_path / "ingest"))
    keys = good.select("partition", "offset").unionByName(bad.select("partition", "offset"))
    distinct = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).select("partition", "offset").distinct()
    assert keys.count() == distinct.count() == keys.distinct().count()
    assert spark_rows(good) == spark_rows(ingest.ingest_messages(spark, sf001))


def test_flush_rerun_writes_nothing_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "flush")
    first = spark_rows(run_flush(spark, sf001, out))
    marks = spark.read.parquet(os.path.join(out, "ledger")).count()
    second = spark_rows(run_flush(spark, sf001, out))
    assert first == second
    assert spark.read.parquet(os.path.join(out, "ledger")).count() == marks


def test_audit_appends_every_row(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    n = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).count()
    assert run_audit(spark, sf001, out) == n
    assert run_audit(spark, sf001, out) == n
    assert spark.read.parquet(out).count() == 2 * n


def test_deliveries_resume_with_what_is_unconfirmed(spark, odd, tmp_path):
    ledger, log = str(tmp_path / "ledger"), tmp_path / "sent"

    def deliver(refuse: bool):
        file = str(log)

        def sender():
            def send(payload: str) -> dict:
                """A made-up search engine that may refuse every version ending in 7, or the
                whole request."""
                versions = [int(line.split('"version": ')[1].split(",")[0]) for line in payload.splitlines()[::2]]
                if refuse and len(versions) < 3:
                    raise ConnectionError
                with open(file, "a") as out:
                    out.write("".join(f"{v}\n" for v in versions))
                return {"items": [{"index": {"status": 429 if refuse and v % 10 == 7 else 200}} for v in versions]}
            return send

        log.write_text("")
        return run_deliveries(spark, odd, ledger, sender, batch_size=50), len(log.read_text().split())

    total = index.index_change_feed(spark, odd).count()
    left, sent = deliver(refuse=True)
    assert 0 < left < total <= sent
    assert deliver(refuse=False) == (0, left)
    assert deliver(refuse=False) == (0, 0)
    assert spark.read.parquet(ledger).distinct().count() == total
