"""Depth-first nested lookup: hand-traced cases and a property test against a plain
Python statement of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from eventweave.functions.nested import find_nested, lookup_paths

NAME = StructType([StructField("name", StringType())])
SCHEMA = StructType([
    StructField("header", StructType([StructField("name", StringType()), StructField("child", NAME)])),
    StructField("items", ArrayType(NAME)),
    StructField("attrs", MapType(StringType(), NAME)),
    StructField("grid", ArrayType(ArrayType(NAME))),
    StructField("name", StringType()),
    StructField("trailer", NAME),
])


def row(header_name=None, child=None, items=None, attrs=None, grid=None, name=None, trailer=None):
    header = {"name": header_name, "child": {"name": child}} if (header_name or child) else None
    return ({"header": header, "items": items, "attrs": attrs, "grid": grid, "name": name,
             "trailer": {"name": trailer} if trailer else None},)


CASES = [
    (row(header_name="h", name="top"), "name", "h"),
    (row(child="deep", name="top"), "name", "top"),
    (row(items=[{"name": None}, {"name": "b"}, {"name": "c"}], name="top"), "name", "b"),
    (row(items=[], name="top"), "name", "top"),
    (row(attrs={"x": {"name": "m"}}), "name", None),
    (row(grid=[[{"name": "g"}]]), "name", None),
    (row(trailer="t"), "name", None),
    (row(header_name="h", name="top"), "Name", None),
]


def test_hand_traced_cases(spark):
    schema = StructType([StructField("p", SCHEMA)])
    for value, field, expected in CASES:
        df = spark.createDataFrame([value], schema)
        got = df.select(find_nested(F.col("p"), SCHEMA, field).alias("v")).first().v
        assert got == expected, (value, field)


def test_candidate_paths():
    paths = [p.path for p in lookup_paths(SCHEMA, "name")]
    assert paths == ["header.name", "items[].name", "name"]


def reference_lookup(value, dtype, field):
    """The lookup rules written directly over Python values."""
    if value is None or not isinstance(dtype, StructType):
        return None
    for f in dtype.fields:
        child = value.get(f.name)
        if f.name == field:
            return child
        if isinstance(f.dataType, StructType):
            found = reference_lookup(child, f.dataType, field)
            if found is not None:
                return found
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            for element in child or []:
                found = reference_lookup(element, f.dataType.elementType, field)
                if found is not None:
                    return found
    return None


TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "x y"]))
NAMED = st.one_of(st.none(), st.builds(lambda n: {"name": n}, TEXT))
VALUES = st.builds(
    lambda hn, child, items, name, trailer: {
        "header": None if hn == "absent" else {"name": hn, "child": child},
        "items": items, "attrs": None, "grid": None, "name": name, "trailer": trailer},
    st.one_of(st.just("absent"), TEXT), NAMED, st.one_of(st.none(), st.lists(NAMED, max_size=3)), TEXT, NAMED)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUES, min_size=1, max_size=40))
def test_lookup_matches_rules(spark, values):
    schema = StructType([StructField("i", StringType()), StructField("p", SCHEMA)])
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], schema)
    got = {r.i: r.v for r in df.select("i", find_nested(F.col("p"), SCHEMA, "name").alias("v")).collect()}
    for i, v in enumerate(values):
        assert got[str(i)] == reference_lookup(v, SCHEMA, "name"), v
