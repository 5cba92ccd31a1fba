"""Time expressions that give the same answer whatever the session time zone is.

Index names and event bindings are defined on UTC dates and wall clocks, so nothing here
depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"
_MICROS_PER_DAY = 86_400_000_000


def utc_wall(ts: Column) -> Column:
    """UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """UTC calendar date of an instant as yyyy-MM-dd."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant's UTC wall clock with a datetime pattern."""
    return F.date_format(utc_wall(ts), pattern)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall clock as a UTC instant."""
    elapsed = (ts_ntz - F.lit(_EPOCH_NTZ).cast("timestamp_ntz")).cast("interval second")
    seconds = elapsed.cast("decimal(20,6)")
    return F.timestamp_micros((seconds * F.lit(1_000_000)).cast("bigint"))


def truncate_ms(ts: Column) -> Column:
    """Drop sub-millisecond digits of an instant."""
    return F.timestamp_millis(F.unix_millis(ts))


def index_name(prefix: str, ts: Column) -> Column:
    """Daily index of an instant: the prefix directly followed by its UTC date."""
    return F.concat(F.lit(prefix), utc_date_text(ts))
