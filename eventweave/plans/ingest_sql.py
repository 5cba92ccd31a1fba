"""Reference SQL (DuckDB dialect) for the raw-topic jobs that need no Avro decoding."""

from __future__ import annotations

from eventweave.plans.correlation_sql import utf8_sql

SCANNED_EVENTS_SQL = f"""
SELECT {utf8_sql('key')} AS key, date_trunc('millisecond', timestamp) AS event_time, "partition", "offset", value
FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

AUDIT_ROWS_SQL = f"""
SELECT {utf8_sql('key')} AS key, "partition", "offset", timestamp FROM topic_messages
"""

REDELIVERED_SQL = """
SELECT "partition", "offset", count(*) AS deliveries FROM topic_messages
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM l WHERE "offset" - prev > 1
"""

RESOLVED_SCHEMAS_SQL = """
WITH m AS (
  SELECT "partition", "offset", value FROM topic_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), h AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN octet_length(value) < 5 OR substr(hex(value), 1, 2) <> '00' THEN 'bad_header' END AS hs,
         CASE WHEN value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS u
  FROM m
), s AS (
  SELECT *, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS sid FROM h
)
SELECT s."partition", s."offset",
       coalesce(hs, CASE WHEN w.schema_id IS NULL THEN 'unknown_schema' ELSE 'ok' END) AS status,
       s.sid AS schema_id, w.subject, w.version
FROM s LEFT JOIN writer_schemas w ON w.schema_id = s.sid
"""
