"""Text conversions and the start-name comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType


def utf8_text(col: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subsequence by U+FFFD.

    Valid UTF-8 round-trips exactly; null stays null and empty bytes give "".
    """
    return F.make_valid_utf8(col.cast("string"))


def union_members(dtype: DataType) -> list[StructField]:
    """The members of a value that may have several types: a struct of which one field is set.

    Their names are numbers, which no field of a record can have. Other types have none.
    """
    fields = dtype.fields if isinstance(dtype, StructType) else []
    return fields if fields and all(f.name.isdigit() for f in fields) else []


def as_text(col: Column, dtype: DataType) -> Column:
    """A scalar value as text: strings as they are, bytes decoded, others cast."""
    if members := union_members(dtype):
        return F.coalesce(*[as_text(col.getField(f.name), f.dataType) for f in members])
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, BinaryType):
        return utf8_text(col)
    return col.cast("string")


def _quote_regex(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def equals_ignore_case(col: Column, value: str) -> Column:
    """True when ``col`` has ``value``'s length and every character matches ignoring case.

    Characters are compared one at a time, equal directly, after upper-casing or after
    lower-casing both, so the long s matches s while no trimming or folding of whole
    strings happens ("ß" never equals "SS"). Null input gives null.
    """
    return col.rlike("(?iu)\\A" + _quote_regex(value) + "\\z")
