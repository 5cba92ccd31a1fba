"""Schema-driven expressions over nested event payloads.

Events carry their correlation id, step name and payload timestamp at any depth. These
functions walk a payload's Spark schema once, when the plan is built, and return Catalyst
expressions, so the per-row work stays in whole-stage code generation.

Lookup rules (depth first):

* fields of a struct are visited in stored order and names compare exactly;
* a field with the wanted name ends the search of that struct with its value, even null;
* before that, every struct field is searched the same way and a non-null result wins,
  so an earlier nested hit beats a later top-level field;
* an array of structs yields the first non-null result among its elements;
* maps, scalars and arrays of arrays are not searched; no match gives null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from eventweave.functions.text import as_text, union_members, utf8_text


def _searchable(dtype: DataType) -> StructType | None:
    if isinstance(dtype, StructType):
        return dtype
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return dtype.elementType
    return None


def _can_hold(dtype: StructType, field: str) -> bool:
    for f in dtype.fields:
        if f.name == field:
            return True
        inner = _searchable(f.dataType)
        if inner is not None and _can_hold(inner, field):
            return True
    return False


def find_nested(col: Column, dtype: DataType, field: str) -> Column:
    """Depth-first lookup of ``field`` in a struct column, as text (null when absent)."""
    found = _lookup(col, dtype, field)
    return found if found is not None else F.lit(None).cast("string")


def _lookup(col: Column, dtype: DataType, field: str) -> Column | None:
    if not isinstance(dtype, StructType):
        return None
    parts: list[Column] = []
    for f in dtype.fields:
        child = col.getField(f.name)
        if f.name == field:
            parts.append(as_text(child, f.dataType))
            break
        if isinstance(f.dataType, StructType):
            sub = _lookup(child, f.dataType, field)
            if sub is not None:
                parts.append(sub)
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            element = f.dataType.elementType
            if _can_hold(element, field):
                parts.append(_first_in_array(child, element, field))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else F.coalesce(*parts)


def _struct_chain(dtype: StructType, field: str) -> list[str] | None:
    """Field names leading to the only candidate of a lookup, when that candidate is
    reached through structs alone and holds text; otherwise None."""
    paths = lookup_paths(dtype, field)
    if len(paths) != 1 or "[]" in paths[0].path or paths[0].type_name != "string":
        return None
    return paths[0].path.split(".")


def _first_in_array(arr: Column, element: StructType, field: str) -> Column:
    """First non-null lookup result among an array's struct elements.

    When each element has a single struct path to a text field, the field is pulled out
    of all elements at once and nulls are dropped, which stays in generated code;
    otherwise each element is searched with a lambda.
    """
    chain = _struct_chain(element, field)
    if chain is not None:
        values = arr
        for name in chain:
            values = values.getField(name)
        return F.get(F.array_compact(values), 0)
    per_element = F.transform(arr, _element_lookup(element, field))
    return F.get(F.filter(per_element, lambda v: v.isNotNull()), 0)


def _element_lookup(element: StructType, field: str):
    def look(e: Column) -> Column:
        return _lookup(e, element, field)
    return look


@dataclass(frozen=True)
class LookupPath:
    """One candidate of a lookup: a dotted path (``[]`` marks an array step) and its type."""

    path: str
    type_name: str


def lookup_paths(dtype: StructType, field: str, type_name=None, prefix: str = "") -> list[LookupPath]:
    """Ordered candidate paths of a lookup in a struct schema.

    The lookup result is the first non-null value among these paths (for an array step,
    the first element with a non-null result). ``type_name`` maps a leaf's DataType to the
    name reported for it.
    """
    name_of = type_name or (lambda t: t.simpleString())
    out: list[LookupPath] = []
    for f in dtype.fields:
        path = f"{prefix}{f.name}"
        if f.name == field:
            out.append(LookupPath(path, name_of(f.dataType)))
            break
        if isinstance(f.dataType, StructType):
            out.extend(lookup_paths(f.dataType, field, name_of, path + "."))
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            out.extend(lookup_paths(f.dataType.elementType, field, name_of, path + "[]."))
    return out


def normalize(col: Column, dtype: DataType) -> Column:
    """Turn bytes and map keys into text at any depth; leave every other value as it is."""
    if isinstance(dtype, BinaryType):
        return utf8_text(col)
    if isinstance(dtype, StructType):
        if not _has_binary(dtype):
            return col
        fields = [normalize(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, ArrayType):
        if not _has_binary(dtype.elementType):
            return col
        return F.transform(col, lambda e: normalize(e, dtype.elementType))
    if isinstance(dtype, MapType):
        out = col
        if not isinstance(dtype.keyType, StringType):
            out = F.transform_keys(out, lambda k, v: as_text(k, dtype.keyType))
        if _has_binary(dtype.valueType):
            out = F.transform_values(out, lambda k, v: normalize(v, dtype.valueType))
        return out
    return col


def normalized_type(dtype: DataType) -> DataType:
    """The type ``normalize`` gives for a value of ``dtype``."""
    if isinstance(dtype, BinaryType):
        return StringType()
    if isinstance(dtype, StructType):
        return StructType([f.__class__(f.name, normalized_type(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(normalized_type(dtype.elementType), True)
    if isinstance(dtype, MapType):
        key = dtype.keyType if isinstance(dtype.keyType, StringType) else StringType()
        return MapType(key, normalized_type(dtype.valueType), True)
    return dtype


def _has_binary(dtype: DataType) -> bool:
    if isinstance(dtype, BinaryType):
        return True
    if isinstance(dtype, StructType):
        return any(_has_binary(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_binary(dtype.elementType)
    if isinstance(dtype, MapType):
        return not isinstance(dtype.keyType, StringType) or _has_binary(dtype.valueType)
    return False


_JSON_OPTIONS = {"ignoreNullFields": "false"}


def value_text(col: Column, dtype: DataType) -> Column:
    """A value as document text: scalars as text, nested values as JSON of their
    normalized content (nulls included)."""
    if members := union_members(dtype):
        return F.coalesce(*[value_text(col.getField(f.name), f.dataType) for f in members])
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.to_json(normalize(col, dtype), _JSON_OPTIONS)
    return as_text(col, dtype)


def record_to_map(col: Column, dtype: StructType) -> Column:
    """A record as a field-name to text map with every top-level field, nulls included."""
    keys = [F.lit(f.name) for f in dtype.fields]
    values = [value_text(col.getField(f.name), f.dataType) for f in dtype.fields]
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def record_to_json(col: Column, dtype: StructType) -> Column:
    """A record as one JSON object of its normalized content, null fields included."""
    return F.to_json(normalize(col, dtype), _JSON_OPTIONS)
