"""Reference SQL (DuckDB dialect) for the per-event jobs and the correlation reports."""

from __future__ import annotations

from eventweave.plans.correlation_sql import MESSAGES_CTE, equals_ignore_case_sql, lookups_sql, utc_day_sql, utf8_sql

_START = equals_ignore_case_sql("name", "PROCESS_START")

#: Lookups for every input row.
NESTED_FIELDS_SQL = f"""
SELECT "partition", "offset", arrival_time, id AS bpiId, name, payload_ts AS timestamp
FROM (SELECT "partition", "offset", arrival_time, {lookups_sql()} FROM process_events)
"""

START_FLAGS_SQL = f"""
SELECT "partition", "offset", arrival_time, id, name, coalesce(id IS NOT NULL AND {_START}, false) AS is_start
FROM (SELECT "partition", "offset", arrival_time, {lookups_sql()} FROM process_events)
"""

NORMALIZED_VALUES_SQL = f"""
SELECT "partition", "offset", arrival_time,
       {utf8_sql('payload.legacy.name')} AS legacy_name,
       {utf8_sql('payload.legacy.bpiId')} AS legacy_bpiId,
       CASE WHEN payload.attrs IS NULL THEN NULL ELSE
         map_from_entries(list_transform(map_entries(payload.attrs),
           lambda e: struct_pack(k := e.key, v := {utf8_sql('e.value')}))) END AS attrs
FROM process_events
"""

REKEYED_EVENTS_SQL = f"""
SELECT "partition", "offset", arrival_time, key AS old_key, id AS new_key,
       CASE WHEN coalesce(id IS NOT NULL AND {_START}, false) THEN 'start' ELSE 'other' END AS branch
FROM (SELECT "partition", "offset", arrival_time, key, {lookups_sql()} FROM process_events)
"""

BRANCH_COUNTS_SQL = f"""
WITH t AS (
  SELECT "partition" AS p, "offset" AS o, id,
         CASE WHEN coalesce(id IS NOT NULL AND {_START}, false) THEN 'start' ELSE 'other' END AS branch
  FROM (SELECT "partition", "offset", {lookups_sql()} FROM process_events)
)
SELECT b.branch, count(t.branch)::BIGINT AS n_rows, count(DISTINCT CASE WHEN t.branch IS NOT NULL THEN (t.p, t.o) END)::BIGINT AS n_messages,
       count(CASE WHEN t.branch IS NOT NULL AND t.id IS NULL THEN 1 END)::BIGINT AS n_null_id
FROM (VALUES ('start'), ('other')) b(branch) LEFT JOIN t ON t.branch = b.branch
GROUP BY b.branch
"""

DAILY_ROUTES_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", event_time, arrival_time FROM process_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY arrival_time) = 1
)
SELECT "partition", "offset", 'aggregated-info' || {utc_day_sql('event_time')} AS event_index,
       'aggregated-info' || {utc_day_sql('arrival_time')} AS arrival_index,
       {utc_day_sql('event_time')} <> {utc_day_sql('arrival_time')} AS moved
FROM m
"""

DEDUPED_EVENTS_SQL = """
SELECT "partition", "offset", key, event_time, schema_id, arrival_time, n_copies
FROM (SELECT *, count(*) OVER (PARTITION BY "partition", "offset") AS n_copies FROM process_events)
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY arrival_time) = 1
"""

KEYLESS_EVENTS_SQL = MESSAGES_CTE + """
SELECT schema_id, count(*) AS n_messages, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE id = '') AS n_empty_id,
       count(*) FILTER (WHERE id <> regexp_replace(id, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS n_untrimmed_id,
       count(*) FILTER (WHERE contains(id, '�')) AS n_replaced_id
FROM msg GROUP BY schema_id
"""

_RELAXED = "replace(regexp_replace(name, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+$', '', 'g'), '-', '_')"

START_NAME_VARIANTS_SQL = MESSAGES_CTE + f"""
SELECT name, count(*) AS n_messages, count(*) FILTER (WHERE is_start) AS n_starts,
       NOT {_START} AS near_miss
FROM msg WHERE {equals_ignore_case_sql(_RELAXED, 'PROCESS_START')}
GROUP BY name
"""

LATE_EVENTS_SQL = MESSAGES_CTE + """
SELECT part AS "partition", off AS "offset", id, is_start, event_time, arrival_time,
       floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms
FROM msg WHERE epoch_us(arrival_time) - epoch_us(event_time) > 2400000000
"""

APPROX_KEYS_EXACT_SQL = MESSAGES_CTE + f"""
SELECT 'aggregated-info' || {utc_day_sql('event_time')} AS index_name, count(*) AS n_messages,
       count(DISTINCT id) AS approx_ids
FROM msg GROUP BY 1
"""

KEY_SKEW_SQL = MESSAGES_CTE + """
SELECT id, count(*) AS n_messages, count(*) FILTER (WHERE is_start) AS n_starts,
       count(*) / (SELECT count(*) FROM msg) AS share
FROM msg WHERE id IS NOT NULL GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM msg)
"""

TOP_CORRELATION_KEYS_SQL = MESSAGES_CTE + """
, per_id AS (SELECT id, count(*) AS n_pairs FROM pairs GROUP BY id)
SELECT (row_number() OVER (ORDER BY n_pairs DESC, id ASC))::INTEGER AS rank, id, n_pairs,
       (SELECT count(*) FROM msg m WHERE m.is_start AND m.id = per_id.id) AS n_starts
FROM per_id ORDER BY n_pairs DESC, id ASC LIMIT 10
"""

DAILY_INDEX_SUMMARY_SQL = MESSAGES_CTE + """
, w AS (SELECT index_name, count(*) AS n_writes, count(*) FILTER (WHERE phase = 0) AS n_start_writes,
               count(*) FILTER (WHERE phase = 1) AS n_joined_writes FROM indexed GROUP BY index_name),
  d AS (SELECT index_name, count(*) AS n_documents, count(*) FILTER (WHERE phase = 1) AS n_joined_documents
        FROM final GROUP BY index_name)
SELECT w.index_name, n_writes, n_start_writes, n_joined_writes, n_documents, n_joined_documents
FROM w JOIN d USING (index_name)
"""

ORPHAN_STARTS_SQL = MESSAGES_CTE + f"""
SELECT part AS start_partition, off AS start_offset, id, event_time AS start_time,
       'aggregated-info' || {utc_day_sql('event_time')} AS index_name
FROM msg s WHERE is_start AND NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.start_partition = s.part AND p.start_offset = s.off)
"""

UNMATCHED_EVENTS_SQL = MESSAGES_CTE + """
SELECT id, count(*) AS n_unmatched, min(event_time) AS first_time, max(event_time) AS last_time,
       (SELECT count(*) FROM msg s WHERE s.is_start AND s.id = o.id) AS n_starts
FROM msg o WHERE NOT is_start AND id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.other_partition = o.part AND p.other_offset = o.off)
GROUP BY id
"""

MULTI_START_PAIRS_SQL = MESSAGES_CTE + """
SELECT other_partition, other_offset, id, count(*) AS n_starts, min(start_time) AS first_start_time,
       max(start_time) AS last_start_time
FROM pairs GROUP BY other_partition, other_offset, id HAVING count(*) >= 2
"""

LATE_PAIR_LOSS_SQL = MESSAGES_CTE + f"""
SELECT 'aggregated-info' || {utc_day_sql('greatest(other_time, start_time)')} AS index_name, count(*) AS n_pairs,
       count(*) FILTER (WHERE epoch_us(other_arrival) - epoch_us(other_time) > 2400000000
                           OR epoch_us(start_arrival) - epoch_us(start_time) > 2400000000) AS n_late_pairs,
       n_late_pairs / n_pairs AS late_share
FROM pairs GROUP BY 1
"""

START_FOLLOWUPS_SQL = MESSAGES_CTE + """
SELECT s.part AS start_partition, s.off AS start_offset, s.id, s.event_time AS start_time,
       count(p.id) FILTER (WHERE p.other_first) AS n_before,
       count(p.id) FILTER (WHERE NOT p.other_first) AS n_after,
       max(p.other_time) AS last_followup_time
FROM msg s LEFT JOIN pairs p ON p.start_partition = s.part AND p.start_offset = s.off
WHERE s.is_start
GROUP BY s.part, s.off, s.id, s.event_time
"""

_BUCKET = "to_timestamp(floor(epoch_us({}) / 2400000000) * 2400)"

JOIN_BUCKET_LOAD_SQL = MESSAGES_CTE + f"""
, load AS (
  SELECT id, {_BUCKET.format('event_time')} AS bucket_start, count(*) FILTER (NOT is_start) AS n_others,
         count(*) FILTER (is_start) AS n_starts
  FROM msg WHERE id IS NOT NULL GROUP BY ALL
), matched AS (
  SELECT id, {_BUCKET.format('other_time')} AS bucket_start, count(*) AS n_pairs FROM pairs GROUP BY ALL
)
SELECT l.id, l.bucket_start, l.n_others, l.n_starts,
       (SELECT coalesce(sum(n.n_starts), 0)::BIGINT FROM load n WHERE n.id = l.id
          AND abs(epoch(n.bucket_start) - epoch(l.bucket_start)) <= 2400) AS n_near_starts,
       coalesce(m.n_pairs, 0) AS n_pairs
FROM load l LEFT JOIN matched m ON m.id = l.id AND m.bucket_start = l.bucket_start
"""

WINDOW_COVERAGE_SQL = MESSAGES_CTE + """
, lengths AS (SELECT unnest([5, 10, 20, 40, 80, 160, 320]) AS window_minutes),
near AS (
  SELECT l.window_minutes, (o.part, o.off) AS event, (s.part, s.off) AS start
  FROM lengths l, msg o JOIN msg s ON o.id = s.id AND s.is_start AND NOT o.is_start
  WHERE abs(epoch_us(o.event_time) - epoch_us(s.event_time)) <= l.window_minutes * 60000000::BIGINT
)
SELECT l.window_minutes, count(n.event) AS n_pairs, count(DISTINCT n.event) AS n_matched_events,
       count(DISTINCT n.start) AS n_matched_starts
FROM lengths l LEFT JOIN near n USING (window_minutes) GROUP BY l.window_minutes
"""
