"""The correlation flow on a hand-made timeline of window edges, keys and days."""

import pytest
from pyspark.sql import functions as F

from builders import events
from eventweave.operators.correlate import correlate
from eventweave.operators.documents import document_writes, final_documents, order_columns
from eventweave.operators.messages import message_table
from eventweave.params import FlowParams
from eventweave.plans.sessions import session_documents_df

PARAMS = FlowParams(start_name="START")

TIMELINE = [
    (0, 1, "A", "step", "2024-01-01 09:19:59.999"),   # 1 ms too early
    (0, 2, "A", "step", "2024-01-01 09:20:00"),       # on the lower bound, before its start
    (0, 3, "A", "start", "2024-01-01 10:00:00"),      # lower-case start
    (0, 4, "B", "step", "2024-01-01 10:00:00"),       # no start
    (0, 5, None, "START", "2024-01-01 10:01:00"),     # no key, so not a start
    (0, 6, "C", "Start", "2024-01-01 10:05:00"),      # nothing follows
    (0, 7, "D", "START", "2024-01-01 10:10:00"),      # first of two starts
    (0, 8, "D", None, "2024-01-01 10:15:00"),         # no name; matches both starts
    (0, 9, "D", "START", "2024-01-01 10:20:00"),      # second start
    (0, 10, "A", "step", "2024-01-01 10:40:00"),      # on the upper bound
    (0, 11, "A", "step", "2024-01-01 10:40:00.001"),  # 1 ms too late
    (0, 12, "E", "START", "2024-01-01 23:50:00"),     # before midnight
    (0, 13, "E", "step", "2024-01-02 00:10:00"),      # goes to the next day's index
]


@pytest.fixture(scope="module")
def messages(spark):
    return message_table(events(spark, TIMELINE), PARAMS).cache()


def test_starts(messages):
    starts = sorted(r.offset for r in messages.where("is_start").collect())
    assert starts == [3, 6, 7, 9, 12]


def test_pairs(messages):
    pairs = sorted((r.other_offset, r.start_offset) for r in correlate(messages, PARAMS).collect())
    assert pairs == [(2, 3), (8, 7), (8, 9), (10, 3), (13, 12)]


def test_write_order(messages):
    writes = document_writes(messages, correlate(messages, PARAMS), PARAMS)
    ordered = writes.orderBy(*order_columns()).collect()
    labels = [r.start_offset if r.phase == 0 else (r.event_offset, r.start_offset) for r in ordered]
    assert labels == [3, (2, 3), 6, 7, (8, 7), 9, (8, 9), (10, 3), 12, (13, 12)]


def test_final_documents(messages):
    writes = document_writes(messages, correlate(messages, PARAMS), PARAMS)
    docs = {(r.index_name, r.id): r.event_offset for r in final_documents(writes).collect()}
    assert docs == {
        ("aggregated-info2024-01-01", "A"): 10, ("aggregated-info2024-01-01", "C"): 6,
        ("aggregated-info2024-01-01", "D"): 8, ("aggregated-info2024-01-01", "E"): 12,
        ("aggregated-info2024-01-02", "E"): 13,
    }


def test_sessions(messages):
    rows = session_documents_df(messages, PARAMS).collect()
    got = {r.id: (r.n_events, r.first_event, r.last_event) for r in rows}
    assert got == {"A": (5, "0:1", "0:11"), "B": (1, "0:4", "0:4"), "C": (1, "0:6", "0:6"),
                   "D": (3, "0:7", "0:9"), "E": (2, "0:12", "0:13")}


def test_repeated_delivery_changes_nothing(spark, messages):
    again = TIMELINE + [(0, 10, "A", "step", "2024-01-01 10:40:00", "2024-01-02 09:00:00")]
    repeated = message_table(events(spark, again), PARAMS)
    assert repeated.count() == messages.count()
    first = repeated.where(F.col("offset") == 10).first()
    assert first.arrival_time == messages.where(F.col("offset") == 10).first().arrival_time
