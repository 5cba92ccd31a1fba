"""Reference SQL (DuckDB dialect) for the session, accumulation, signup and index jobs."""

from __future__ import annotations

from eventweave.plans.correlation_sql import MESSAGES_CTE, equals_ignore_case_sql, utc_day_sql

_ORDER = "struct_pack(a := trigger_time, b := t_p, c := t_o, d := phase, e := partner_time, f := p_p, g := p_o)"

ACCUMULATED_DOCUMENTS_SQL = MESSAGES_CTE + f"""
SELECT index_name, id, count(*) AS n_writes, count(*) FILTER (WHERE phase = 0) AS n_starts,
       arg_min_null(latestUpdateTimestamp, {_ORDER}) AS latestUpdateTimestamp,
       count(*) FILTER (WHERE phase = 0) > 0 AS startEventAdded,
       arg_min_null(event_partition || ':' || event_offset, {_ORDER}) AS first_event,
       arg_max_null(event_partition || ':' || event_offset, {_ORDER}) AS last_event
FROM indexed GROUP BY index_name, id
"""

_POS = "struct_pack(a := event_time, b := part, c := off)"

SESSION_DOCUMENTS_SQL = MESSAGES_CTE + f"""
, g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 2400000000 THEN 1 ELSE 0 END AS new
  FROM msg WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY event_time, part, off)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY id ORDER BY event_time, part, off ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE is_start) AS n_starts, count(*) FILTER (WHERE is_start) > 0 AS startEventAdded,
       arg_max_null(payload_ts, {_POS}) AS latestUpdateTimestamp,
       arg_min_null(part || ':' || off, {_POS}) AS first_event,
       arg_max_null(part || ':' || off, {_POS}) AS last_event
FROM s GROUP BY id, sid
"""

SESSION_FLUSH_SQL = MESSAGES_CTE + f"""
, p AS (
  SELECT *, floor((epoch_us(arrival_time) - epoch_us(TIMESTAMPTZ '2026-02-02 00:00:00+00')) / 30000000)::BIGINT AS b
  FROM msg WHERE id IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 2400000000 THEN 1 ELSE 0 END AS new
  FROM p WINDOW w AS (PARTITION BY b, id ORDER BY event_time, part, off)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY b, id ORDER BY event_time, part, off ROWS UNBOUNDED PRECEDING) AS sid FROM g
), docs AS (
  SELECT id, b AS batch_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
         count(*) FILTER (WHERE is_start) > 0 AS startEventAdded,
         arg_max_null(payload_ts, {_POS}) AS latestUpdateTimestamp,
         string_agg(part || ':' || off, ',' ORDER BY event_time, part, off) AS events
  FROM s GROUP BY id, b, sid
)
SELECT 'aggregated-info' || {utc_day_sql('session_end')} AS index_name, id, batch_id, session_start, session_end,
       n_events, startEventAdded, latestUpdateTimestamp, events
FROM docs
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY batch_id DESC, session_end DESC, session_start DESC) = 1
"""

_SIGNUP_EVENTS = """
WITH e0 AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL)
"""

_SIGNUP = equals_ignore_case_sql("event_type", "SIGNUP")

SIGNUP_DOCUMENTS_SQL = _SIGNUP_EVENTS + f"""
, ev AS (
  SELECT event_id, CAST(user_id AS VARCHAR) AS id, date_trunc('millisecond', ts) AS t,
         coalesce(user_id IS NOT NULL AND {_SIGNUP}, false) AS is_start,
         row_number() OVER (ORDER BY date_trunc('millisecond', ts) NULLS FIRST, event_id NULLS FIRST,
           user_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST) AS rk
  FROM e0
), writes AS (
  SELECT id, event_id, 0 AS phase, event_id AS start_event_id, NULL::VARCHAR AS lut, t AS w_t, rk AS w_rk, rk AS p_rk
  FROM ev WHERE is_start
  UNION ALL
  SELECT s.id, o.event_id, 1, s.event_id, strftime(o.t, '%Y-%m-%d %H:%M:%S.%g'),
         greatest(o.t, s.t), greatest(o.rk, s.rk), least(o.rk, s.rk)
  FROM ev o JOIN ev s ON o.id = s.id AND s.is_start AND NOT o.is_start
   AND o.t BETWEEN s.t - INTERVAL 40 MINUTE AND s.t + INTERVAL 40 MINUTE
)
SELECT 'aggregated-info' || strftime(w_t, '%Y-%m-%d') AS index_name, id, event_id, phase, start_event_id,
       lut AS latestUpdateTimestamp, false AS startEventAdded
FROM writes
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY w_rk DESC, phase DESC, p_rk DESC) = 1
"""

SIGNUP_SESSIONS_SQL = _SIGNUP_EVENTS + f"""
, g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 2400000000
                 THEN 1 ELSE 0 END AS new
  FROM e0 WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE coalesce({_SIGNUP}, false)) AS n_signups
FROM s GROUP BY user_id, sid
"""

LATEST_DOCUMENTS_SQL = """
SELECT index_name, id, write_id, write_time, latestUpdateTimestamp, startEventAdded, relatedEvents
FROM index_writes
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY write_time DESC, write_id DESC) = 1
"""

CURRENT_DOCUMENT_SIZES_SQL = """
SELECT index_name, id, write_id, write_time, latestUpdateTimestamp, startEventAdded,
       len(relatedEvents)::INTEGER AS n_events
FROM index_writes
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY write_time DESC, write_id DESC) = 1
"""

MERGED_DOCUMENTS_SQL = """
SELECT index_name, id, count(*) AS n_writes,
       arg_min_null(latestUpdateTimestamp, struct_pack(a := write_time, b := write_id)) AS latestUpdateTimestamp,
       bool_or(startEventAdded) AS startEventAdded,
       flatten(list(relatedEvents ORDER BY write_time, write_id)) AS relatedEvents,
       len(flatten(list(relatedEvents ORDER BY write_time, write_id))) AS n_events
FROM index_writes GROUP BY index_name, id
"""

UPSERTED_INDEX_SQL = """
WITH e AS (
  SELECT * FROM index_writes WHERE write_time < TIMESTAMPTZ '2026-02-16 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY write_time DESC, write_id DESC) = 1
), u AS (
  SELECT *, false AS from_batch FROM e
  UNION ALL
  SELECT *, true FROM index_writes WHERE write_time >= TIMESTAMPTZ '2026-02-16 00:00:00+00'
)
SELECT index_name, id, write_id, write_time, latestUpdateTimestamp, startEventAdded,
       len(relatedEvents)::INTEGER AS n_events, from_batch
FROM u
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY write_time DESC, write_id DESC, from_batch) = 1
"""

KEPT_SESSIONS_SQL = """
SELECT batch_id, id, session_start, session_end, len(relatedEvents)::INTEGER AS n_events, startEventAdded
FROM session_buffer b
WHERE NOT EXISTS (SELECT 1 FROM processed_keys k WHERE k.batch_id = b.batch_id AND k.id = b.id)
"""

FLUSHED_INDEX_SQL = f"""
SELECT 'aggregated-info' || {utc_day_sql('session_end')} AS index_name, id, batch_id, session_start, session_end,
       len(relatedEvents)::INTEGER AS n_events, startEventAdded, latestUpdateTimestamp
FROM session_buffer b
WHERE NOT EXISTS (SELECT 1 FROM processed_keys k WHERE k.batch_id = b.batch_id AND k.id = b.id)
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY batch_id DESC, session_end DESC,
  session_start DESC, n_events DESC, startEventAdded DESC, latestUpdateTimestamp DESC NULLS LAST) = 1
"""

CHANGE_FEED_SQL = """
SELECT run_start, index_name, id, write_id, epoch_ms(write_time) AS version,
       lag(epoch_ms(write_time)) OVER (PARTITION BY index_name, id ORDER BY run_start) AS replaced_version,
       latestUpdateTimestamp, startEventAdded, relatedEvents
FROM (SELECT *, to_timestamp(floor(epoch_us(write_time) / 3600000000) * 3600) AS run_start FROM index_writes
      QUALIFY row_number() OVER (PARTITION BY index_name, id, run_start ORDER BY write_time DESC, write_id DESC) = 1)
"""
