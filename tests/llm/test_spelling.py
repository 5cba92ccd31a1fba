"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from eventweave.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    found = {}
    for word, n in words.items():
        near = [x for x in words if one_edit(word, x)]
        form = min(near, key=lambda x: (-words[x], x), default=None)
        found[word] = (form if near and words[form] >= 2 * n else None, len(near))
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        form, n_near = found[word]
        yield word, (words[word], n_near, form, words.get(form), root)


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(8)
    found = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 4000) for _ in range(700)}
    return found | {"straße": 9, "strase": 3, "strasse": 40, "ÿÿÿÿÿ": 5, "ÿÿÿÿÿÿ": 10, "x" * 300: 3, "x" * 299: 7}


@pytest.mark.parametrize("group_words", [20_000, 7])
def test_variants_equal_a_comparison_of_all_words(spark, words, group_words):
    rows = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), group_words).collect()
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(rows) == len(words)
    assert found == dict(expected(words))
    assert sum(x[2] is not None and x[2] != x[4] for x in found.values()) > 2


def test_words_are_counted_over_whole_texts(docs, texts):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = crc32(f"{i * 3 + 1}:{run}".encode())
            counts[run[:check % len(run)] + run[check % len(run) + 1:] if check % 7 == 0 else run] += 1
    found = {r.word: r.n for r in spelling.count_words(docs, typo_rate=7).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_empty_table(empty):
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0
