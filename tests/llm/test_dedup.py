"""Exact copies, similar documents and repeated passages against brute force."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventweave.llm import exact_dedup, ngram_join, suffix_dedup
from eventweave.llm.components import connected_components


def by_key(df, key="key"):
    rows = {row[key]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.mark.parametrize("known", ["doc_id < 150", "doc_id > 150", "true", "false"])
def test_equal_texts_keep_the_smallest_id(docs, known):
    found = by_key(exact_dedup.resolve(docs, F.expr(known)))
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    assert len(found) == docs.count()
    for text, ids in groups.items():
        for i in ids:
            expected = (min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (found[i].keep, found[i].n, found[i].digest) == expected
    kept = exact_dedup.deduplicate(docs, F.expr(known))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(map(min, groups.values()))


def test_repeated_rows_leave_one(docs):
    twice = docs.unionByName(docs)
    kept = exact_dedup.deduplicate(twice, exact_dedup.earlier_half(twice))
    assert kept.count() == exact_dedup.deduplicate(docs, exact_dedup.earlier_half(docs)).count()


def components_of(keys, links):
    parent = {k: k for k in keys}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {k: root(k) for k in keys}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (200, 201), (201, 202), (202, 200)]
    found = {r.key: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components_of({k for pair in links for k in pair}, links)
    assert found == expected


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups(docs, width, percent):
    sets = {}
    for row in docs.collect():
        ascii_lower = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower)
        grams = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets[row.doc_id] = grams or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components_of(sets, links)
    found = by_key(ngram_join.similar_groups(docs, width, percent))
    assert {k: (r.n_shingles, r.component) for k, r in found.items()} == {k: (len(s), expected[k]) for k, s in sets.items()}
    assert len(links) > 50


def test_keep_distinct_leaves_one_of_each_group(docs):
    groups = ngram_join.similar_groups(docs)
    kept = ngram_join.keep_distinct(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component for r in groups.collect()}


def test_repeated_rows_leave_one_similar_text(docs):
    kept = ngram_join.keep_distinct(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in ngram_join.keep_distinct(docs).collect())
    nameless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    assert ngram_join.keep_distinct(nameless).count() == 3


def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up pages that share most words, but too few to pass as similar."""
    compared, compare = [], ngram_join.compare

    def counting(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(ngram_join, "compare", counting)
    template = " ".join(f"t{i}" for i in range(400))
    for pages in (100, 300):
        compared.clear()
        rows = [(p, template + " " + " ".join(f"own{p}x{i}" for i in range(26 + p % 5))) for p in range(pages)]
        rows += [(1000 + p, text + " end") for p, text in rows[:10]]
        found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
        assert {r.key: r.component for r in found.collect()} == {p: p % 1000 for p, _ in rows}
        assert 0 < sum(compared) < 8 * pages


def rows_of_joins(df):
    """Run a query; how many rows each of its joins gave."""
    df.collect()
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in name:
            todo.append(node.plan())
        else:
            if "Join" in name:
                found.append(node.metrics().apply("numOutputRows").value())
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_a_large_group_of_similar_texts_is_not_paired_with_itself(spark, monkeypatch):
    """Made-up copies of one text, most of them changed little and some too much to pass."""
    joined, compare = [], ngram_join.compare

    def watching(pairs, sets):
        joined.extend(rows_of_joins(pairs))
        return compare(pairs, sets)

    monkeypatch.setattr(ngram_join, "compare", watching)
    rng = random.Random(3)
    copies = []
    for key in range(300):
        words = [f"w{i}" for i in range(300)]
        for place in rng.sample(range(300), rng.randrange(1, 16)):
            words[place] = f"changed{rng.randrange(50)}"
        copies.append((key, " ".join(words)))
    ngram_join.similar_groups(spark.createDataFrame(copies, "doc_id long, text string"))
    indexed = 300 * 60  # n-grams of the copies in the index, at most
    assert 0 < max(joined) < indexed


def without_repeats(rows, length=50):
    """Remaining bytes and removed ranges, remembering every string of the length seen so far."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        gone = set()
        for i, string in enumerate(strings):
            if string in seen:
                gone.update(range(i, i + length))
        seen.update(strings)
        edges = [i for i in range(len(text) + 1) if (i in gone) != (i - 1 in gone)]
        out[key] = (bytes(b for i, b in enumerate(text) if i not in gone), list(zip(edges[::2], edges[1::2])))
    return out


def test_repeated_passages_go(docs):
    expected = without_repeats([(r.doc_id, (r.text or "").encode()) for r in docs.collect()])
    found = by_key(suffix_dedup.remove_repeats(docs))
    assert {k: (bytes(r.kept), [tuple(s) for s in r.spans]) for k, r in found.items()} == expected
    assert sum(len(spans) for _, spans in expected.values()) > 30


def test_periodic_texts(spark):
    rows = [(1, "ab" * 60), (2, "ba" * 40 + "end"), (3, "a" * 55), (4, "a" * 200 + "ab" * 30), (5, "é" * 40), (None, "a" * 60)]
    found = {r.key: bytes(r.kept) for r in suffix_dedup.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = without_repeats([(999 if k is None else k, t.encode()) for k, t in rows])
    assert found == {None if k == 999 else k: kept for k, (kept, _) in expected.items()}


def test_empty_tables(empty):
    assert exact_dedup.resolve(empty, F.lit(True)).count() == 0
    assert exact_dedup.deduplicate(empty, exact_dedup.earlier_half(empty)).count() == 0
    assert ngram_join.similar_groups(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
