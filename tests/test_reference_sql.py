"""Every batch job against an independent DuckDB statement of its result."""

import os

import pytest

from compare import diff, duck
from eventweave.plans import (
    correlation,
    correlation_sql,
    events,
    events_sql,
    index,
    ingest,
    ingest_sql,
    reports,
    sessions,
    sessions_sql,
)

CASES = [
    (correlation.correlate_backfill, correlation_sql.FINAL_DOCUMENTS_SQL),
    (correlation.correlate_events, correlation_sql.CORRELATED_PAIRS_SQL),
    (correlation.start_documents, correlation_sql.START_DOCUMENTS_SQL),
    (correlation.joined_documents, correlation_sql.JOINED_DOCUMENTS_SQL),
    (correlation.document_writes_query, correlation_sql.DOCUMENT_WRITES_SQL),
    (correlation.reindex_day, correlation_sql.REINDEXED_DAY_SQL),
    (correlation.correlate_processing_clock, correlation_sql.PROCESSING_CLOCK_DOCUMENTS_SQL),
    (events.find_nested_field, events_sql.NESTED_FIELDS_SQL),
    (events.is_start_event, events_sql.START_FLAGS_SQL),
    (events.normalize_values, events_sql.NORMALIZED_VALUES_SQL),
    (events.split_events, events_sql.BRANCH_COUNTS_SQL),
    (events.rekey_events, events_sql.REKEYED_EVENTS_SQL),
    (events.route_daily_index, events_sql.DAILY_ROUTES_SQL),
    (events.dedupe_events, events_sql.DEDUPED_EVENTS_SQL),
    (events.keyless_events, events_sql.KEYLESS_EVENTS_SQL),
    (events.start_name_variants, events_sql.START_NAME_VARIANTS_SQL),
    (events.late_events, events_sql.LATE_EVENTS_SQL),
    (events.key_skew_report, events_sql.KEY_SKEW_SQL),
    (reports.top_correlation_keys, events_sql.TOP_CORRELATION_KEYS_SQL),
    (reports.daily_index_summary, events_sql.DAILY_INDEX_SUMMARY_SQL),
    (reports.orphan_starts, events_sql.ORPHAN_STARTS_SQL),
    (reports.unmatched_events, events_sql.UNMATCHED_EVENTS_SQL),
    (reports.multi_start_pairs, events_sql.MULTI_START_PAIRS_SQL),
    (reports.late_pair_loss, events_sql.LATE_PAIR_LOSS_SQL),
    (reports.start_followups, events_sql.START_FOLLOWUPS_SQL),
    (reports.join_bucket_load, events_sql.JOIN_BUCKET_LOAD_SQL),
    (reports.window_coverage, events_sql.WINDOW_COVERAGE_SQL),
    (sessions.session_documents, sessions_sql.SESSION_DOCUMENTS_SQL),
    (sessions.accumulate_daily_documents, sessions_sql.ACCUMULATED_DOCUMENTS_SQL),
    (sessions.session_flush, sessions_sql.SESSION_FLUSH_SQL),
    (sessions.signup_correlation, sessions_sql.SIGNUP_DOCUMENTS_SQL),
    (sessions.signup_sessions, sessions_sql.SIGNUP_SESSIONS_SQL),
    (index.latest_documents, sessions_sql.LATEST_DOCUMENTS_SQL),
    (index.merge_documents, sessions_sql.MERGED_DOCUMENTS_SQL),
    (index.index_upsert, sessions_sql.UPSERTED_INDEX_SQL),
    (index.skip_processed_keys, sessions_sql.KEPT_SESSIONS_SQL),
    (index.flush_buffer_to_index, sessions_sql.FLUSHED_INDEX_SQL),
    (index.index_change_feed, sessions_sql.CHANGE_FEED_SQL),
    (ingest.scan_events, ingest_sql.SCANNED_EVENTS_SQL),
    (ingest.audit_log, ingest_sql.AUDIT_ROWS_SQL),
    (ingest.redelivered_messages, ingest_sql.REDELIVERED_SQL),
    (ingest.audit_offset_gaps, ingest_sql.OFFSET_GAPS_SQL),
    (ingest.resolve_schemas, ingest_sql.RESOLVED_SCHEMAS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, dataset, job, sql):
    base = os.path.join(data_root, dataset)
    problems = diff(job(spark, base), duck(base), sql)
    assert not problems, problems
