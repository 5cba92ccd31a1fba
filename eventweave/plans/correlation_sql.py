"""Reference SQL (DuckDB dialect) stating what the correlation jobs return.

Each constant is a complete query over tables registered under their own names
(``process_events`` and so on). Tests run them and compare the jobs' results with them.
The SQL is written independently of the Spark plans: a plain self-join instead of the
bucketed join, window ranking instead of struct maxima.
"""

from __future__ import annotations

_FFFD = "�"

# UTF-8 byte sequences, written as patterns over upper-case hex text: the well-formed
# sequences, then the maximal truncated prefixes of a well-formed sequence, then any byte.
_UTF8_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_UTF8_TRUNCATED = (
    "E0[AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)
_UTF8_TOKEN = f"{_UTF8_VALID}|{_UTF8_TRUNCATED}|[0-9A-F]{{2}}"


def utf8_sql(blob: str) -> str:
    """DuckDB expression decoding a BLOB as UTF-8, each maximal ill-formed subsequence
    replaced by U+FFFD."""
    return (
        f"array_to_string(list_transform(regexp_extract_all(hex({blob}), '{_UTF8_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_VALID}') THEN decode(unhex(t)) "
        f"ELSE '{_FFFD}' END), '')"
    )


def equals_ignore_case_sql(col: str, value: str) -> str:
    """DuckDB predicate: same length and every character equal directly, after upper-casing
    or after lower-casing."""
    n = len(value)
    v = value.replace("'", "''")
    ch = f"substr({col}, i, 1)"
    lit = f"substr('{v}', i, 1)"
    return (
        f"(length({col}) = {n} AND list_bool_and(list_transform(range(1, {n + 1}), lambda i: "
        f"{ch} = {lit} OR upper({ch}) = upper({lit}) OR lower({ch}) = lower({lit}))))"
    )


def utc_day_sql(ts: str) -> str:
    return f"strftime(timezone('UTC', {ts}), '%Y-%m-%d')"


def lookups_sql(payload: str = "payload") -> str:
    """The nested lookups over the stored payload layout, written out by hand."""
    return f"""
      coalesce({payload}.header.trace.bpiId,
               list_filter(list_transform({payload}.items, lambda x: x.bpiId), lambda v: v IS NOT NULL)[1],
               {utf8_sql(payload + '.legacy.bpiId')},
               {payload}.bpiId) AS id,
      coalesce({payload}.header.name, {utf8_sql(payload + '.legacy.name')}, {payload}.name) AS name,
      {payload}.timestamp AS payload_ts"""


#: One row per message (earliest arrival) with lookups and the start flag.
MESSAGES_CTE = f"""
WITH raw AS (
  SELECT "partition" AS part, "offset" AS off, arrival_time, event_time, schema_id, key, {lookups_sql()}
  FROM process_events
), msg0 AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY part, off ORDER BY arrival_time) = 1
), msg AS (
  SELECT *, coalesce(id IS NOT NULL AND {equals_ignore_case_sql('name', 'PROCESS_START')}, false) AS is_start
  FROM msg0
), pairs AS (
  SELECT o.id, o.part AS other_partition, o.off AS other_offset, s.part AS start_partition,
         s.off AS start_offset, o.event_time AS other_time, s.event_time AS start_time,
         (o.event_time < s.event_time OR (o.event_time = s.event_time AND
           (o.part < s.part OR (o.part = s.part AND o.off < s.off)))) AS other_first,
         o.payload_ts AS other_ts, o.arrival_time AS other_arrival, s.arrival_time AS start_arrival
  FROM msg o JOIN msg s
    ON o.id = s.id AND s.is_start AND NOT o.is_start
   AND o.event_time BETWEEN s.event_time - INTERVAL 40 MINUTE AND s.event_time + INTERVAL 40 MINUTE
), writes AS (
  SELECT 0 AS phase, part AS event_partition, off AS event_offset, part AS start_partition,
         off AS start_offset, id, NULL::VARCHAR AS latestUpdateTimestamp,
         event_time AS trigger_time, part AS t_p, off AS t_o,
         event_time AS partner_time, part AS p_p, off AS p_o
  FROM msg WHERE is_start
  UNION ALL
  SELECT 1, other_partition, other_offset, start_partition, start_offset, id, other_ts,
         CASE WHEN other_first THEN start_time ELSE other_time END,
         CASE WHEN other_first THEN start_partition ELSE other_partition END,
         CASE WHEN other_first THEN start_offset ELSE other_offset END,
         CASE WHEN other_first THEN other_time ELSE start_time END,
         CASE WHEN other_first THEN other_partition ELSE start_partition END,
         CASE WHEN other_first THEN other_offset ELSE start_offset END
  FROM pairs
), indexed AS (
  SELECT *, 'aggregated-info' || {utc_day_sql('trigger_time')} AS index_name FROM writes
), final AS (
  SELECT index_name, id, latestUpdateTimestamp, false AS startEventAdded, phase,
         event_partition, event_offset, start_partition, start_offset
  FROM indexed
  QUALIFY row_number() OVER (PARTITION BY index_name, id
    ORDER BY trigger_time DESC, t_p DESC, t_o DESC, phase DESC, partner_time DESC, p_p DESC, p_o DESC) = 1
)
"""

CORRELATED_PAIRS_SQL = MESSAGES_CTE + """
SELECT id, other_partition, other_offset, start_partition, start_offset, other_time, start_time, other_first
FROM pairs
"""

START_DOCUMENTS_SQL = MESSAGES_CTE + f"""
SELECT part AS event_partition, off AS event_offset, 'aggregated-info' || {utc_day_sql('event_time')} AS index_name,
       id, NULL::VARCHAR AS latestUpdateTimestamp, false AS startEventAdded, 1 AS n_events
FROM msg WHERE is_start
"""

JOINED_DOCUMENTS_SQL = MESSAGES_CTE + f"""
SELECT other_partition, other_offset, start_partition, start_offset,
       'aggregated-info' || {utc_day_sql('greatest(other_time, start_time)')} AS index_name,
       id, other_ts AS latestUpdateTimestamp, false AS startEventAdded, 1 AS n_events
FROM pairs
"""

DOCUMENT_WRITES_SQL = MESSAGES_CTE + """
SELECT phase, event_partition, event_offset, start_partition, start_offset, index_name, id,
       latestUpdateTimestamp, false AS startEventAdded, trigger_time
FROM indexed
"""

FINAL_DOCUMENTS_SQL = MESSAGES_CTE + """
SELECT * FROM final
"""

REINDEXED_DAY_SQL = MESSAGES_CTE + """
SELECT * FROM final WHERE index_name = 'aggregated-info2026-02-10'
"""

PROCESSING_CLOCK_DOCUMENTS_SQL = MESSAGES_CTE + f"""
, pwrites AS (
  SELECT 0 AS phase, part AS event_partition, off AS event_offset, part AS start_partition,
         off AS start_offset, id, NULL::VARCHAR AS latestUpdateTimestamp,
         arrival_time AS t_t, part AS t_p, off AS t_o, arrival_time AS p_t, part AS p_p, off AS p_o
  FROM msg WHERE is_start
  UNION ALL
  SELECT 1, other_partition, other_offset, start_partition, start_offset, id, other_ts,
         CASE WHEN o_later THEN other_arrival ELSE start_arrival END,
         CASE WHEN o_later THEN other_partition ELSE start_partition END,
         CASE WHEN o_later THEN other_offset ELSE start_offset END,
         CASE WHEN o_later THEN start_arrival ELSE other_arrival END,
         CASE WHEN o_later THEN start_partition ELSE other_partition END,
         CASE WHEN o_later THEN start_offset ELSE other_offset END
  FROM (SELECT *, (other_arrival > start_arrival OR (other_arrival = start_arrival AND
          (other_partition > start_partition OR (other_partition = start_partition AND
           other_offset > start_offset)))) AS o_later FROM pairs)
)
SELECT 'aggregated-info' || {utc_day_sql('t_t')} AS index_name, id, latestUpdateTimestamp,
       false AS startEventAdded, phase, event_partition, event_offset, start_partition, start_offset,
       t_t AS write_time
FROM pwrites
QUALIFY row_number() OVER (PARTITION BY index_name, id
  ORDER BY t_t DESC, t_p DESC, t_o DESC, phase DESC, p_t DESC, p_p DESC, p_o DESC) = 1
"""
