"""Framed Avro messages: hand-checked bytes, rejects, and a round trip through an
independent encoder."""

import json
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventweave.plans.ingest import decoded_messages, rejects, typed_events
from eventweave.sources.tables import TOPIC_MESSAGES, WRITER_SCHEMAS

S1 = {"type": "record", "name": "E", "fields": [{"name": "name", "type": "string"}, {"name": "bpiId", "type": "string"}]}
S2 = {"type": "record", "name": "E", "fields": S1["fields"] + [{"name": "timestamp", "type": ["null", "string"]}]}

FRAMES = [
    ("00 00000001 0A5354415254 0241", ("START", "A", None)),
    ("00 00000002 0873746570 0241 02047431", ("step", "A", "t1")),
    ("00 00000002 0873746570 0241 00", ("step", "A", None)),
    ("01 00000001 00", "bad_header"),
    ("00 00000063 00", "unknown_schema"),
    ("00 00000001 0A5354", "bad_datum"),
    (None, "null_value"),
    ("00 0000", "bad_header"),
    ("00 00000001 0A5354415254 0241 00", "bad_datum"),  # a byte after the datum
]


def _registry(spark, schemas):
    import datetime as dt
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "s", 1, json.dumps(s), when) for i, s in schemas.items()], WRITER_SCHEMAS)


def _messages(spark, values):
    import datetime as dt
    when = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [(b"k", v, "t", 0, i, when, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES).withColumnRenamed("timestamp", "timestamp_msg")


def test_framed_messages(spark):
    values = [bytes.fromhex(h.replace(" ", "")) if h else None for h, _ in FRAMES]
    decoded = decoded_messages(_messages(spark, values), _registry(spark, {1: S1, 2: S2})).cache()
    good = {r.offset: (r.name, r.bpiId, r.timestamp) for r in typed_events(decoded).collect()}
    bad = {r.offset: r.reason for r in rejects(decoded).collect()}
    for i, (_, expected) in enumerate(FRAMES):
        if isinstance(expected, tuple):
            assert good[i] == expected
        else:
            assert bad[i] == expected
    assert set(good) | set(bad) == set(range(len(FRAMES))) and not set(good) & set(bad)


def test_id_of_another_type_is_rejected(spark):
    s3 = {"type": "record", "name": "E", "fields": [{"name": "name", "type": "string"},
                                                    {"name": "bpiId", "type": ["null", "long"]}]}
    values = [bytes.fromhex("0000000003" + "0873746570" + "02" + "54"), bytes.fromhex("0000000003" + "0873746570" + "00")]
    decoded = decoded_messages(_messages(spark, values), _registry(spark, {3: s3}))
    got = {r.offset: r.status for r in decoded.select("offset", "status").collect()}
    assert got == {0: "id_not_text", 1: None}


def test_ids_of_several_types(spark):
    """A text id is accepted whatever else its field may hold; another type is still rejected."""
    wide = {"type": "record", "name": "E", "fields": [
        {"name": "name", "type": "string"}, {"name": "bpiId", "type": ["null", "long", "string", "bytes"]}]}
    bodies = ["04" + "0241", "02" + "54", "00", "06" + "0442ff"]  # a branch's number, then its value
    values = [bytes.fromhex("0000000003" + "0873746570" + body) for body in bodies]
    decoded = decoded_messages(_messages(spark, values), _registry(spark, {3: wide}))
    got = {r.offset: (r.status, r.bpiId) for r in decoded.select("offset", "status", "bpiId").collect()}
    assert got == {0: (None, "A"), 1: ("id_not_text", "42"), 2: (None, None), 3: (None, "B\ufffd")}


def test_a_recursive_schema_stops_only_its_own_messages(spark):
    tree = {"type": "record", "name": "Tree", "fields": [{"name": "child", "type": ["null", "Tree"]}]}
    values = [bytes.fromhex("000000000400"), bytes.fromhex("00000000010A53544152540241")]
    decoded = decoded_messages(_messages(spark, values), _registry(spark, {1: S1, 4: tree}))
    assert {r.offset: r.status for r in decoded.select("offset", "status").collect()} == {0: "bad_datum", 1: None}


# An encoder written separately from the decoder, for round trips.

def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if n & ~0x7F:
            out.append((n & 0x7F) | 0x80)
            n >>= 7
        else:
            out.append(n)
            return bytes(out)


def _enc(schema, v) -> bytes:
    if isinstance(schema, list):
        index = 0 if v is None and "null" in schema else next(i for i, b in enumerate(schema) if b != "null")
        return _zigzag(index) + (b"" if schema[index] == "null" else _enc(schema[index], v))
    if schema == "string":
        raw = v.encode("utf-8")
        return _zigzag(len(raw)) + raw
    if schema == "bytes":
        return _zigzag(len(v)) + v
    if schema in ("int", "long"):
        return _zigzag(v)
    if schema == "double":
        return struct.pack("<d", v)
    if schema == "boolean":
        return b"\x01" if v else b"\x00"
    kind = schema["type"]
    if kind == "record":
        return b"".join(_enc(f["type"], v[f["name"]]) for f in schema["fields"])
    if kind == "array":
        return (_zigzag(len(v)) + b"".join(_enc(schema["items"], x) for x in v) if v else b"") + b"\x00"
    if kind == "map":
        body = b"".join(_enc("string", k) + _enc(schema["values"], x) for k, x in v)
        return (_zigzag(len(v)) + body if v else b"") + b"\x00"
    if kind == "enum":
        return _zigzag(schema["symbols"].index(v))
    raise ValueError(kind)


S_NESTED = {"type": "record", "name": "P", "fields": [
    {"name": "header", "type": {"type": "record", "name": "H", "fields": [
        {"name": "name", "type": ["null", "string"]},
        {"name": "trace", "type": {"type": "record", "name": "T", "fields": [{"name": "bpiId", "type": ["null", "string"]}]}}]}},
    {"name": "items", "type": {"type": "array", "items": {"type": "record", "name": "I", "fields": [
        {"name": "bpiId", "type": ["null", "string"]}, {"name": "qty", "type": "int"}, {"name": "amount", "type": "double"}]}}},
    {"name": "kind", "type": {"type": "enum", "name": "K", "symbols": ["A", "B"]}},
    {"name": "attrs", "type": {"type": "map", "values": "bytes"}},
    {"name": "bpiId", "type": ["null", "string"]},
    {"name": "ok", "type": "boolean"},
    {"name": "n", "type": "long"},
]}

TEXT = st.one_of(st.none(), st.text(max_size=5))
RECORDS = st.fixed_dictionaries({
    "header": st.fixed_dictionaries({"name": TEXT, "trace": st.fixed_dictionaries({"bpiId": TEXT})}),
    "items": st.lists(st.fixed_dictionaries({"bpiId": TEXT, "qty": st.integers(-2**31, 2**31 - 1),
                                             "amount": st.floats(allow_nan=False)}), max_size=3),
    "kind": st.sampled_from(["A", "B"]),
    "attrs": st.lists(st.tuples(st.text(max_size=3), st.binary(max_size=4)), max_size=3),
    "bpiId": TEXT, "ok": st.booleans(), "n": st.integers(-2**63, 2**63 - 1),
})


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORDS, min_size=1, max_size=20))
def test_lookups_after_decode(spark, records):
    values = [b"\x00\x00\x00\x00\x07" + _enc(S_NESTED, r) for r in records]
    decoded = typed_events(decoded_messages(_messages(spark, values), _registry(spark, {7: S_NESTED})))
    got = {r.offset: r.bpiId for r in decoded.collect()}
    for i, r in enumerate(records):
        expected = r["header"]["trace"]["bpiId"]
        if expected is None:
            expected = next((it["bpiId"] for it in r["items"] if it["bpiId"] is not None), None)
        if expected is None:
            expected = r["bpiId"]
        assert got[i] == expected


TIMELINE = [  # (offset, bpiId, name, time) on 2024-01-01 unless a date is given
    (1, "A", "step", "09:19:59.999"), (2, "A", "step", "09:20:00"), (3, "A", "start", "10:00:00"),
    (4, "B", "step", "10:00:00"), (5, None, "START", "10:01:00"), (6, "C", "Start", "10:05:00"),
    (7, "D", "START", "10:10:00"), (8, "D", None, "10:15:00"), (9, "D", "START", "10:20:00"),
    (10, "A", "step", "10:40:00"), (11, "A", "step", "10:40:00.001"), (12, "E", "START", "23:50:00"),
    (13, "E", "step", "2024-01-02 00:10:00"),
]
S_EVENT = {"type": "record", "name": "Ev", "fields": [
    {"name": "header", "type": ["null", {"type": "record", "name": "Hd", "fields": [
        {"name": "trace", "type": {"type": "record", "name": "Tr", "fields": [
            {"name": "bpiId", "type": ["null", "string"]}]}}]}]},
    {"name": "name", "type": ["null", "string"]},
    {"name": "timestamp", "type": ["null", "string"]},
]}


def test_timeline_from_raw_messages(spark):
    """The whole flow from framed Avro messages: ids nested in a header, one repeated delivery."""
    import datetime as dt

    from eventweave.params import FlowParams
    from eventweave.plans.ingest import correlate_decoded

    rows = []
    for offset, bpi, name, when in TIMELINE:
        text = when if " " in when else "2024-01-01 " + when
        at = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        record = {"header": {"trace": {"bpiId": bpi}}, "name": name, "timestamp": f"t{offset}"}
        value = b"\x00\x00\x00\x00\x09" + _enc(S_EVENT, record)
        rows.append((b"k", value, "t", 0, offset, at, 0))
    rows.append(rows[9])  # offset 10 delivered twice
    messages = spark.createDataFrame(rows, TOPIC_MESSAGES).dropDuplicates(["topic", "partition", "offset"])
    decoded = decoded_messages(messages.withColumnRenamed("timestamp", "timestamp_msg"), _registry(spark, {9: S_EVENT}))
    docs = correlate_decoded(typed_events(decoded), FlowParams(start_name="START")).collect()
    got = {(r.index_name, r.id): (r.event_offset, r.phase, r.latestUpdateTimestamp) for r in docs}
    assert got == {
        ("aggregated-info2024-01-01", "A"): (10, 1, "t10"), ("aggregated-info2024-01-01", "C"): (6, 0, None),
        ("aggregated-info2024-01-01", "D"): (8, 1, "t8"), ("aggregated-info2024-01-01", "E"): (12, 0, None),
        ("aggregated-info2024-01-02", "E"): (13, 1, "t13"),
    }
