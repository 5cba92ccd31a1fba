"""Raw-topic reports against a header parse written directly in Python, and the
registry reports against the registered schemas."""

import os
from collections import Counter

import pyarrow.parquet as pq

from eventweave.plans import ingest


def _header_reason(value, known):
    if value is None:
        return "null_value"
    if len(value) < 5 or value[0] != 0:
        return "bad_header"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    return None if sid in known else "unknown_schema"


def test_reject_summary_header_reasons(spark, sf001):
    msgs = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).to_pylist()
    known = {r["schema_id"] for r in pq.read_table(os.path.join(sf001, "writer_schemas.parquet")).to_pylist()}
    first = {}
    rows = Counter()
    for m in msgs:
        k = (m["topic"], m["partition"], m["offset"])
        first.setdefault(k, m)
        rows[k] += 1
    expected_msgs, expected_rows = Counter(), Counter()
    for k, m in first.items():
        reason = _header_reason(m["value"], known)
        if reason:
            expected_msgs[reason] += 1
            expected_rows[reason] += rows[k]
    got = {r.reason: (r.n_messages, r.n_rows) for r in ingest.reject_summary(spark, sf001).collect()}
    for reason in ("null_value", "bad_header", "unknown_schema"):
        assert got.get(reason, (0, 0)) == (expected_msgs[reason], expected_rows[reason])
    assert sum(n for n, _ in got.values()) == len(first)
    assert sum(n for _, n in got.values()) == len(msgs)


def test_schema_usage_counts_headers(spark, sf001):
    msgs = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).to_pylist()
    seen = {}
    for m in msgs:
        v = m["value"]
        if v is not None and len(v) >= 5 and v[0] == 0:
            seen.setdefault((m["topic"], m["partition"], m["offset"]), int.from_bytes(v[1:5], "big", signed=True))
    expected = Counter(seen.values())
    got = {r.schema_id: r.n_messages for r in ingest.schema_usage(spark, sf001).collect()}
    assert got == dict(expected)


def test_lookup_paths_follow_schema_order(spark, sf001):
    got = {(r.schema_id, r.field): (list(r.paths), list(r.types)) for r in ingest.lookup_paths(spark, sf001).collect()}
    assert got[(102, "bpiId")] == (["header.trace.bpiId", "bpiId"], ["string", "string"])
    assert got[(103, "bpiId")] == (["items[].bpiId"], ["string"])
    assert got[(104, "name")] == (["legacy.name"], ["bytes"])
    assert got[(105, "name")] == (["name"], ["enum"])
    assert got[(106, "bpiId")] == (["bpiId"], ["long"])


def test_unified_schema_flags_conflicts(spark, sf001):
    got = {r.field: r for r in ingest.unified_payload_schema(spark, sf001).collect()}
    assert got["bpiId"].conflict and list(got["bpiId"].types) == ["long", "string"]
    assert got["name"].conflict and list(got["name"].types) == ["enum", "string"]
    assert not got["timestamp"].conflict and got["timestamp"].n_schemas == 6 and got["timestamp"].nullable
    assert got["header"].first_schema == 102 and got["header"].nullable


def test_end_to_end_equals_correlating_the_ingested_table(spark, odd):
    """The end-to-end job decodes before removing repeated deliveries; the result must
    equal correlating the typed table that ingest writes."""
    from compare import spark_rows

    staged = ingest.correlate_decoded(ingest.ingest_messages(spark, odd))
    assert spark_rows(ingest.ingest_and_correlate(spark, odd)) == spark_rows(staged)


def test_end_to_end_decodes_each_message_once(spark, sf001):
    """All reads of the decoded events share one shuffle, so the decoder runs once."""
    import contextlib
    import io

    df = ingest.ingest_and_correlate(spark, sf001)
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert final.count("MapInArrow (") == 1
