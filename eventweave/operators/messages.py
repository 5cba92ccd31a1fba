"""Per-message operators: field lookup, start classification, branch split and dedupe.

A message is one (partition, offset) of the source topic. The topic delivers at least
once, so a message may appear in several rows; every job that must not repeat work reads
messages through :func:`dedupe_messages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweave.functions.nested import find_nested
from eventweave.functions.text import equals_ignore_case
from eventweave.params import DEFAULT, FlowParams

ID_FIELD = "bpiId"
NAME_FIELD = "name"
TIMESTAMP_FIELD = "timestamp"


def payload_type(df: DataFrame, payload: str = "payload") -> StructType:
    dtype = df.schema[payload].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"column {payload!r} must be a struct, got {dtype.simpleString()}")
    return dtype


def with_lookups(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``id``, ``name`` and ``payload_ts``: the nested bpiId, name and timestamp."""
    dtype = payload_type(df, payload)
    col = F.col(payload)
    return df.withColumns({
        "id": find_nested(col, dtype, ID_FIELD),
        "name": find_nested(col, dtype, NAME_FIELD),
        "payload_ts": find_nested(col, dtype, TIMESTAMP_FIELD),
    })


def is_start(id_col: Column, name_col: Column, params: FlowParams = DEFAULT) -> Column:
    """True when the event starts a process: it has a text id (empty counts) and its name
    equals the start name ignoring case, character by character. Never null."""
    return F.coalesce(id_col.isNotNull() & equals_ignore_case(name_col, params.start_name), F.lit(False))


def with_start_flag(df: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    return df.withColumn("is_start", is_start(F.col("id"), F.col("name"), params))


def branch(is_start_col: Column) -> Column:
    """Branch label of the split: ``start`` or ``other``."""
    return F.when(is_start_col, F.lit("start")).otherwise(F.lit("other"))


def split_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Starts and others: every row goes to exactly one of the two."""
    return df.where(F.col("is_start")), df.where(~F.col("is_start"))


def dedupe_messages(df: DataFrame, columns: list[str], keys: tuple[str, ...] = ("partition", "offset"),
                    arrival: str = "arrival_time", copies: str | None = None) -> DataFrame:
    """One row per message with the content of its earliest-arriving row.

    Rows sharing a message's earliest arrival time are copies, so the choice is exact.
    The aggregate combines copies on the map side before the shuffle on the message key,
    which is spread evenly by offset. ``copies`` names an optional count of the rows.
    """
    content = [c for c in columns if c not in keys and c != arrival]
    aggs = [F.min_by(F.struct(*content), F.col(arrival)).alias("_first"),
            F.min(arrival).alias(arrival)]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, arrival, *[F.col("_first").getField(c).alias(c) for c in content],
                      *([copies] if copies else []))


def looked_up(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The narrow columns the correlation jobs share, still one row per delivery. Only the
    payload fields the lookups touch are read from storage."""
    return with_lookups(events).select("partition", "offset", "arrival_time", "event_time", "id", "name", "payload_ts",
                                       *extra)


def message_table_of(rows: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """One row per message, with its start flag, from rows of ``looked_up``."""
    return with_start_flag(dedupe_messages(rows, rows.columns), params)


def message_table(events: DataFrame, params: FlowParams = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """The narrow per-message table the correlation jobs share.

    Columns: partition, offset, arrival_time (earliest), event_time, id, name, payload_ts,
    is_start and any ``extra`` source columns.
    """
    return message_table_of(looked_up(events, extra), params)
