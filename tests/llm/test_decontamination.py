"""Benchmark passages in documents, against a search word by word."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from eventweave.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def items(spark, texts):
    """Made-up benchmark items: passages of the texts, short, odd and repeated ones."""
    rng_texts = [t for t in texts if t and len(t.split()) > 30]
    rows = [(i, " ".join(t.split()[5:5 + n])) for i, (t, n) in enumerate(zip(rng_texts, [10, 11, 25, 9, 12, 30]))]
    rows += [(20, "Word"), (21, "two, WORDS!"), (22, None), (23, "... --"), (3, "la la la la"), (None, "stone5 bridge2"),
             (24, "never anywhere in these texts at all, not one of its windows"), (25, rows[0][1])]
    return spark.createDataFrame(rows, "item_id long, text string")


def expected(texts, items):
    windows = {}
    for row in items:
        words = WORD.findall(lower(row.text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add("null" if row.item_id is None else str(row.item_id))
    sizes = {len(w) for w in windows}
    for text in texts:
        words = WORD.findall(lower(text))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (items_here := windows.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    found |= items_here
        yield len(words), hit, sorted(found)


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_hits_equal_a_word_by_word_search(docs, texts, items, part_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_BYTES", 1000)
    found = {r.row.doc_id: r for r in decontamination.find_items(docs, items, part_bytes=part_bytes).collect()}
    assert len(found) == len(texts)
    contaminated = 0
    for i, (n_words, hit, names) in enumerate(expected(texts, items.collect())):
        row = found[i * 3 + 1]
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, len(hit), names)
        words = sum(len(WORD.findall(lower((texts[i] or "").encode()[s.start:s.end].decode()))) for s in row.spans)
        assert words == len(hit)
        assert all(a.end < b.start for a, b in pairwise(row.spans))
        contaminated += bool(hit)
    assert 3 < contaminated < len(texts)


def test_documents_or_passages_are_removed(docs, items):
    clean = decontamination.drop_documents(docs, items)
    assert clean.columns == docs.columns
    found = decontamination.find_items(docs, items)
    assert clean.count() == found.filter("n_hit = 0").count()
    cut = decontamination.cut_passages(docs, items)
    assert cut.schema == docs.schema and cut.count() == docs.count()
    untouched = docs.join(clean.select("doc_id"), "doc_id").select("doc_id", "text")
    assert untouched.exceptAll(cut.select("doc_id", "text")).count() == 0
    # Words on both sides of a cut may meet and form a short item anew, but no long one.
    long_items = items.filter(F.size(F.split("text", " ")) >= 10)
    assert decontamination.find_items(cut, long_items).filter("n_hit > 0").count() == 0


def test_empty_tables(docs, items, empty):
    assert decontamination.find_items(empty, items).count() == 0
    assert decontamination.drop_documents(docs, items.limit(0)).count() == docs.count()
