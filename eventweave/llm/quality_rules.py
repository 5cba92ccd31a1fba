"""Rule-based quality filter, in SQL expressions only.

Fixed rules reject texts that are short or repeat themselves. The others are judged by
their hashed n-grams: the log-likelihood ratio of trusted texts against the whole corpus,
both taken as multinomials over hash buckets, averaged over the text's n-grams and held
against one threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.tables import SPACES, documents, text_or_empty, word_count

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Percentage of the words that may lie in repeated 3-word windows.
MAX_REPEATED = 50
#: Hash buckets of the words and word pairs, at least.
BUCKETS = 1 << 13
#: Mean log-likelihood ratio per n-gram that a text must reach.
THRESHOLD = -0.07


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it and
    wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: str) -> Column:
    return F.filter(F.split(text_or_empty(text), SPACES), lambda w: w != "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def bucket_count(grams: int) -> int:
    """Buckets for a corpus of so many n-grams: 8 times the square root, rounded up to a
    power of two.

    With too few, rare n-grams that tell texts apart share buckets with all others; with too
    many, most buckets have too few n-grams to trust their ratio.
    """
    return max(BUCKETS, 1 << math.ceil(math.log2(8 * math.sqrt(max(grams, 1)))))


def buckets(hashes: Column, count: int) -> Column:
    """Buckets, out of ``count``, of all words and of all pairs of neighbouring words."""
    singles = F.transform(hashes, lambda h: F.pmod(h, F.lit(count)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(count)).cast("int"))
    return F.concat(singles, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """Per bucket, the log of its share in trusted texts over its share in all texts.

    ``trusted`` holds keys. Every text of the corpus and every trusted one counts, and every
    bucket as if it had been seen once more, so unseen n-grams have a finite ratio.
    """
    size = bucket_count(2 * (docs.agg(F.sum(word_count(text))).first()[0] or 0))
    # Hashing the short keys of each partition saves sorting the texts.
    marks = trusted.select(key).distinct().withColumn("_trusted", F.lit(1)).hint("shuffle_hash")
    grams = docs.select(key, text).join(marks, key, "left").select(
        "_trusted", F.explode(let(word_hashes(words_of(text)), lambda hashes: buckets(hashes, size))).alias("_bucket"))
    counts = grams.groupBy("_bucket").agg(F.count("*").alias("corpus"), F.count("_trusted").alias("target"))
    every = docs.sparkSession.range(size).select(F.col("id").cast("int").alias("_bucket"))
    filled = every.join(counts, "_bucket", "left").fillna(0)
    share = lambda name: (F.col(name) + 1) / (F.col(f"all_{name}") + size)
    totals = filled.agg(F.sum("corpus").alias("all_corpus"), F.sum("target").alias("all_target"))
    ratios = filled.crossJoin(F.broadcast(totals)).select("_bucket", F.log(share("target") / share("corpus")).alias("r"))
    return [row.r for row in ratios.orderBy("_bucket").collect()]  # one row a bucket


def repeated_words(hashes: Column) -> Column:
    """Number of words in 3-word windows that the text holds at least twice.

    Each window becomes one integer, its hash rounded to a multiple of the text's length
    plus its position. Sorted, equal windows are neighbours and still know where they are.
    """
    n = F.size(hashes)
    all_windows = F.transform(F.slice(hashes, 1, F.greatest(n - 2, F.lit(0))),
                              lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def count(windows: Column) -> Column:
        keyed = F.transform(windows, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), n) + i)
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, let(let(F.sort_array(keyed), places), covered)).otherwise(F.lit(0).cast("long"))

    def places(keys: Column) -> Column:
        start = lambda key: key - F.pmod(key, n)
        same = lambda key, i: F.coalesce(start(F.get(keys, i)) == start(key), F.lit(False))
        repeated = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
        return F.sort_array(F.transform(repeated, lambda key: F.pmod(key, n)))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(all_windows, count)


def judge(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add the rules' counts, ``llr`` (mean log-likelihood ratio), ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Input columns with the added names are
    replaced.
    """
    whole = text_or_empty(text)
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def mean_ratio(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get(table, b))
        return F.coalesce(total / F.nullif(F.size(grams), F.lit(0)), F.lit(0.0))

    def measures(words: Column) -> Column:
        by_hash = let(word_hashes(words), lambda hashes: F.struct(
            repeated_words(hashes).alias("repeated"), let(buckets(hashes, len(ratios)), mean_ratio).alias("llr")))
        return F.struct(F.size(words).cast("long").alias("n"), F.length(F.array_join(words, "")).cast("long").alias("chars"),
                        by_hash.alias("by_hash"))

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)
    return (docs.withColumn("_words", let(words_of(text), measures))
            .withColumns({"n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
                          "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
                          "n_dup_lines": repeats, "n_repeat_words": F.col("_words.by_hash.repeated"),
                          "llr": F.col("_words.by_hash.llr")})
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= THRESHOLD))
            .drop("_words"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rules' counts and the verdict for every document; good labels mark trusted texts."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    return judge(docs, log_ratios(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")
