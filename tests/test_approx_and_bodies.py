"""Approximate reports against exact brute force, document maps and bulk bodies."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventweave.plans import events, index
from eventweave.sinks.index_table import bulk_actions, check_bulk_response, send_bulk


def test_approx_keys_within_five_percent(spark, sf001):
    approx = {r.index_name: (r.n_messages, r.approx_ids) for r in events.approx_keys_per_index(spark, sf001).collect()}
    from eventweave.plans.correlation import messages_of
    from eventweave.functions.timeutil import index_name
    exact = messages_of(spark, sf001).groupBy(index_name("aggregated-info", F.col("event_time")).alias("i")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        n, a = approx[r.i]
        assert n == r.n and abs(a - r.d) <= 0.05 * r.d


def test_lateness_percentiles_rank_error(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "process_events.parquet"), columns=["event_time", "arrival_time"])
    df = table.to_pandas()
    df["lag"] = (df.arrival_time - df.event_time).dt.total_seconds().mul(1000).apply(math.floor)
    df["hour"] = df.arrival_time.dt.floor("h")
    got = {r.hour.replace(tzinfo=None): r for r in events.lateness_percentiles(spark, sf001).collect()}
    groups = df.groupby(df.hour.dt.tz_localize(None))
    assert len(got) == groups.ngroups
    for hour, g in groups:
        r = got[hour.to_pydatetime()]
        lags = sorted(g.lag)
        n = len(lags)
        assert r.n_rows == n and r.max_ms == lags[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_event_maps_hold_every_field(spark, sf001):
    rows = events.events_to_maps(spark, sf001).collect()
    for r in rows[:2000]:
        assert r.n_fields == 11 and len(r.event_map) == 11
        assert r.n_null == sum(v is None for v in r.event_map.values())
        for key in ("header", "items", "legacy", "attrs"):
            if r.event_map[key] is not None:
                json.loads(r.event_map[key])


def test_bodies_round_trip(spark, sf001):
    bodies = {(r.index_name, r.id): r for r in index.render_index_bodies(spark, sf001).collect()}
    current = index.latest_documents(spark, sf001).collect()
    assert len(bodies) == len(current)
    for doc in current:
        b = bodies[(doc.index_name, doc.id)]
        parsed = json.loads(b.body)
        assert set(parsed) == {"id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents"}
        assert parsed["id"] == doc.id and parsed["latestUpdateTimestamp"] == doc.latestUpdateTimestamp
        assert parsed["startEventAdded"] is doc.startEventAdded
        assert parsed["relatedEvents"] == [dict(m) for m in doc.relatedEvents]
        assert b.version == int(doc.write_time.timestamp() * 1000)


def test_bulk_response_checks():
    # Made-up bulk responses for the test.
    assert check_bulk_response({"items": [{"index": {"status": 201}}, {"index": {"status": 409}}]}) == 2
    with pytest.raises(RuntimeError):
        check_bulk_response({"items": [{"index": {"status": 201}}, {"index": {"status": 500}}]})
    payload = bulk_actions([{"index_name": "aggregated-info2026-02-02", "id": "ü", "version": 5, "body": "{}"}])
    action, body = payload.strip().split("\n")
    assert json.loads(action)["index"]["version_type"] == "external_gte" and "ü" in action and body == "{}"


def test_send_bulk_from_executors(spark, sf001, tmp_path):
    out = str(tmp_path)

    def make_sender():
        import uuid as _uuid

        def send(payload):
            lines = payload.strip().split("\n")
            with open(f"{out}/{_uuid.uuid4().hex}.ndjson", "w", encoding="utf-8") as fh:
                fh.write(payload)
            # Made-up responses: every other document is already newer in the index.
            return {"items": [{"index": {"status": 409 if i % 2 else 201}} for i in range(len(lines) // 2)]}
        return send

    bodies = index.render_index_bodies(spark, sf001)
    send_bulk(bodies, make_sender, batch_size=100)
    sent = sum(open(os.path.join(out, f), encoding="utf-8").read().count("\n") for f in os.listdir(out)) // 2
    assert sent == bodies.count()
