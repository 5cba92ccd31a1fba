"""Bytes to text and the per-character start-name comparison."""

from pyspark.sql import functions as F

from eventweave.functions.text import equals_ignore_case, utf8_text

BYTES = [
    (b"a\xffb", "a�b"),
    (b"\xe2\x82", "�"),
    (b"\xc0\xaf", "��"),
    (b"\xed\xa0\x80", "���"),
    (b"ok\xe2\x82\xacx", "ok€x"),
    (b"", ""),
    (None, None),
]


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(b,) for b, _ in BYTES], "b binary")
    got = [r.t for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [t for _, t in BYTES]


PAIRS = [
    ("SignUp", "signup", True),
    ("K", "k", True),        # Kelvin sign
    ("ß", "SS", False),      # sharp s never becomes two letters
    ("İ", "i", True),        # dotted capital I
    ("ı", "I", True),        # dotless small i
    ("ς", "Σ", True),   # final sigma
    ("PROCESS_ſTART", "PROCESS_START", True),   # long s
    (" PROCESS_START", "PROCESS_START", False),  # no trimming
    ("PROCESS_START ", "PROCESS_START", False),
    ("PROCESS-START", "PROCESS_START", False),
    ("a.c", "abc", False),       # the start name is matched literally
    ("x\\Ey", "x\\Ey", True),   # quoting survives a \E in the name
]


def test_equals_ignore_case(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in PAIRS], "n string")
    for (name, start, expected), r in zip(PAIRS, df.collect()):
        got = spark.createDataFrame([(name,)], "n string").select(equals_ignore_case(F.col("n"), start).alias("m")).first().m
        assert got == expected, (name, start)
