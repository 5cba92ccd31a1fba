"""Helpers the corpus operators share: word patterns and intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.session import run_dir

#: A run of the ASCII white space characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: anything else, so a no-break space or punctuation belongs to words.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Number of words of a text, 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def pieces(text: str | bytes, separator: re.Pattern, size: int = 1 << 20) -> Iterator[str | bytes]:
    """A long text cut at separators, into pieces of about ``size``."""
    start = 0
    while len(text) - start > size and (cut := separator.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder in the shared folder, for files that go when the session ends."""
    path = run_dir(spark, job)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(jvm_path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts lineage so that a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
