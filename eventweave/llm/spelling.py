"""Group the spelling variants of a corpus's words.

Words one edit apart share their first or their last half. So the vocabulary is cut into
groups of words with an equal half, and each group is scanned in sorted order: a word's
rows of the edit matrix, three cells wide, are taken over from its predecessor as far as
both agree, and words whose shared prefix is more than one edit away from all others are
skipped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.tables import documents, pieces, stored
from eventweave.session import ship_package

WORD = re.compile("[a-zÀ-ÿ]+")
_BETWEEN = re.compile("[^a-zÀ-ÿ]")
#: Code points of the shortest words that are compared.
SHORTEST = 5
#: Occurrences that make a run of letters a word.
FEWEST = 3
#: One in this many distinct runs of a document loses a letter, to have misspellings to find.
TYPO_RATE = 97
#: Distinct words a task counts before it passes them on.
COUNTED = 300_000
#: Words of a group that one task compares; larger groups are split among several.
GROUP_WORDS = 20_000
#: Words for each task that compares groups. Comparing takes long for so few bytes, so Spark's
#: own choice of tasks by size would be too few.
TASK_WORDS = 20_000

_FAR = 2


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next row of a banded edit matrix, and the cells of a row.

    A row holds the distances of a word's first i letters to the first i-1, i and i+1 letters
    of another, at most 2 each. It is written as one number: 8 times that in base 3. The next
    row follows from it and from which of the other's letters i-1, i and i+1 (counted from 0)
    equal the word's letter i: the three bits that are added to the number.
    """
    cells = np.array([(a, b, c) for a in range(3) for b in range(3) for c in range(3)])
    after = np.zeros((27, 8), dtype=np.uint8)
    for row, (a, b, c) in enumerate(cells):
        for same in range(8):
            first = min(b + 1, a + 1 - (same & 1), _FAR)
            middle = min(c + 1, b + 1 - (same >> 1 & 1), first + 1, _FAR)
            last = min(c + 1 - (same >> 2 & 1), middle + 1, _FAR)
            after[row, same] = 8 * (first * 9 + middle * 3 + last)
    return after.ravel(), np.repeat(cells, 8, axis=0)


_AFTER, _CELLS = _transitions()
_ALL_FAR = 8 * 26
#: The row of equal prefixes.
_EQUAL = 8 * (1 * 9 + 0 * 3 + 1)


def near_pairs(words: Sequence[str], others: Sequence[str], start: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the sorted ``words`` with any: its place and the places of all ``others``
    exactly one edit away. All of them share their first ``start`` letters."""
    # Where a word meets itself, a prefix that nothing but one word is near is its own.
    alone = int(set(words) <= set(others))
    longest = max(map(len, others)) + 2
    letters = np.array(others, dtype=f"<U{longest}").view(np.uint32).reshape(len(others), longest)
    lengths = np.array([len(x) for x in others])
    equal: dict[tuple[int, str], np.ndarray] = {}

    def same(i: int, letter: str) -> np.ndarray:
        if (i, letter) not in equal:
            hits = (letters[:, max(0, i - 1):i + 2] == ord(letter)).astype(np.uint8)
            equal[i, letter] = hits @ np.array([1, 2, 4] if i else [2, 4], dtype=np.uint8)
        return equal[i, letter]

    # By letters read of the current word: the others still within one edit, and their rows.
    rows = [(np.arange(len(others)), np.full(len(others), _EQUAL, dtype=np.uint8))]
    previous = ""
    for place, word in enumerate(words):
        shared = len(commonprefix((previous, word))) - start if previous else 0
        previous = word
        if shared >= len(rows):
            continue  # the prefix that ended the last search
        del rows[shared + 1:]
        for i in range(start + shared, min(len(word), longest - 1)):
            left, row = rows[-1]
            row = _AFTER[row + same(i, word[i])[left]]
            near = (row != _ALL_FAR).nonzero()[0]
            if len(near) <= alone:
                break
            rows.append((left[near], row[near]))
        else:
            left, row = rows[-1]
            cell = lengths[left] - len(word) + 1
            inside = (cell >= 0) & (cell <= 2)
            left = left[inside]
            left = left[_CELLS[row[inside], cell[inside]] == 1]
            if len(left) and len(word) < longest:
                yield place, left


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", typo_rate: int | None = None) -> DataFrame:
    """(word, n): occurrences of every word over all documents.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z taken as a-z.
    Kept are words of SHORTEST letters or more that occur FEWEST times or more. With
    ``typo_rate``, one in so many runs of a document loses a letter, chosen by a checksum of
    its key and the run. Null texts have no words; a null key counts as empty text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, int] = defaultdict(int)

        def counted() -> pa.RecordBatch:
            kept = {word: n for word, n in total.items() if len(word) >= SHORTEST}
            total.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for name, raw in zip(batch.column("key"), batch.column("text").cast(pa.binary())):
                head = crc32(f"{name.as_py() or ''}:".encode())
                # bytes.lower changes A-Z only.
                for piece in pieces((raw.as_py() or b"").lower().decode(), _BETWEEN):
                    for word, n in Counter(WORD.findall(piece)).items():
                        if typo_rate and (check := crc32(word.encode(), head)) % typo_rate == 0:
                            lost = check % len(word)
                            word = word[:lost] + word[lost + 1:]
                        total[word] += n
                if len(total) > COUNTED:
                    yield counted()
        yield counted()

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= FEWEST)


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, best) of words with others exactly one inserted, deleted or replaced
    letter away: their number, and (n, word) of the most frequent one, of equally frequent
    ones the first in code-point order.

    ``words`` are distinct, with their count ``n``.
    """
    ship_package(words.sparkSession)
    size = F.char_length("word")
    # Of two near words the shorter one's half is whole in both: a word of even length may
    # also be the longer one of a pair, whose half is one letter less.
    halves = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")))
    entries = words.select("word", "n", F.explode(halves).alias("half")).filter("half > 0").select(
        "word", "n", "half", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    entries = entries.withColumn("head", F.expr("left(if(backwards, reverse(word), word), half)"))
    group = ["backwards", "head"]
    # At most one row for every group_words entries.
    large = entries.groupBy(*group).count().filter(F.col("count") > group_words).select(
        *group, F.ceil(F.col("count") / group_words).cast("int").alias("slices"))
    # A large group is a square of slices: each task compares the words of one with those of another.
    entries = entries.join(large, group, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("slices"))
    cells = entries.withColumn("own", own).withColumn("cell", F.explode(F.sequence(F.lit(0), F.expr("slices * slices - 1"))))
    cells = cells.withColumns({"asks": F.expr("cell div slices = own"), "listed": F.expr("cell % slices = own")})
    cells = cells.filter("asks or listed").select(*group, "cell", "word", "n", "asks", "listed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for (backwards, head, _), members in groupby(rows, key=lambda row: row[:3]):
            found += _compared(list(members), backwards, len(head))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("n", pa.int64()), ("near", pa.string())])
    tasks = words.count() // TASK_WORDS + 1
    found = cells.repartition(tasks, *group, "cell").sortWithinPartitions(*group, "cell").mapInArrow(
        run, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).withColumn(
        "best", F.struct((-F.col("best.n")).alias("n"), "best.word"))


def _compared(members: list[tuple], backwards: bool, half: int) -> Iterator[dict]:
    """The near words within one group, by word: how many, and the most frequent one."""
    step = -1 if backwards else 1
    asking = sorted((word[::step], n) for _, _, _, word, n, asks, _ in members if asks)
    listed = [(word[::step], n) for *_, word, n, _, is_listed in members if is_listed]
    if len(members) < 2 or not asking or not listed:
        return
    counts = np.array([n for _, n in listed])
    lengths = np.array([len(word) for word, _ in listed])
    fronts = np.array([word[::step][:half] for word, _ in listed])
    for place, near in near_pairs([word for word, _ in asking], [word for word, _ in listed], half):
        word = asking[place][0]
        # Two words of the greater length are compared where their own half is the head.
        near = near[np.minimum(lengths[near], len(word)) // 2 == half]
        if backwards:  # words that begin alike too have met already
            near = near[fronts[near] != word[::step][:half]]
        if len(near):
            most = counts[near].max()
            best = min(listed[i][0][::step] for i in near[counts[near] == most].tolist())
            yield {"word": word[::step], "n_near": len(near), "n": int(most), "near": best}


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends, given (word, form) without
    cycles. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.filter("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.drop("moved").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return roots.drop("moved")


def group_variants(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with ``n_near``, the ``form`` it is a variant
    of, that form's count ``form_n``, and the ``root`` that forms lead to.

    A word is a variant of its most frequent near word if that occurs at least twice as often.
    """
    near = F.when(F.col("best.n") >= 2 * F.col("n"), F.col("best"))
    found = words.join(near_words(words, group_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), near.alias("near"))
    found = stored(found.select("word", "n", "n_near", F.col("near.word").alias("form"), F.col("near.n").alias("form_n")),
                   "spelling-variants")
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The spelling variants among all words of ``documents``, misspellings added to them."""
    words = stored(count_words(documents(spark, sf_dir), typo_rate=TYPO_RATE), "spelling-words")
    return group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
