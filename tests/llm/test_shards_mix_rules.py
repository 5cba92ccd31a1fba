"""Sharding, source mixing and quality rules against their definitions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventweave.llm import mixing, quality_rules, sharding


def test_shards_are_even_gapless_and_reproducible(docs):
    rows = sharding.assign_shards(docs, 7).select("doc_id", "shard", "slot").collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == docs.count() and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.assign_shards(docs.repartition(3), 7).select("doc_id", "shard", "slot").collect()
    assert sorted(rows) == sorted(again)


def test_shards_of_repeated_and_no_rows(docs, empty, tmp_path):
    twice = docs.select("doc_id", "text").unionByName(docs.select("doc_id", "text"))
    placed = sharding.assign_shards(twice, 3)
    assert placed.select("shard", "slot").distinct().count() == twice.count()
    assert sharding.assign_shards(empty, 3).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def test_targets_fill_up_to_their_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 300, None: 40, "e": 0}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    targets, left, free = {}, float(sum(sizes.values())), set(sizes)
    while True:  # share by weight, fix the sources above their cap, and share the rest again
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            break
        targets |= {s: 3.0 * sizes[s] for s in above}
        left, free = left - sum(3.0 * sizes[s] for s in above), free - above
    assert {r.source: r.target for r in rows} == pytest.approx(targets | share)


def test_mix_meets_targets(docs):
    many = docs.select("text", "source", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("n"), "doc_id").select(
        (F.col("doc_id") * 20 + F.col("n")).alias("doc_id"), "text", "source")
    rows = mixing.with_copies(many).collect()
    taken, largest = Counter(), Counter()
    for r in rows:
        assert 0 <= r.copies <= 3 and r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 0.05 * target + largest[source]
    mixed = mixing.mix_documents(many)
    assert mixed.columns == many.columns and mixed.count() == sum(r.copies for r in rows)


def test_mix_keeps_columns_of_any_name(docs):
    named = docs.selectExpr("*", "-1 as size", "-2 as target", "'x' as source_size", "-3 as copies", "'y' as row")
    mixed = mixing.mix_documents(named)
    assert mixed.schema == named.schema and mixed.count() > 0
    assert mixed.exceptAll(mixed.filter("size = -1 and target = -2 and copies = -3 and row = 'y'")).count() == 0


def test_mix_of_no_rows(empty):
    assert mixing.with_copies(empty).count() == 0


def test_rule_counts(docs, empty):
    ratios = quality_rules.log_ratios(docs, docs.filter("doc_id % 2 = 0"))
    assert len(ratios) == quality_rules.BUCKETS
    for row in quality_rules.judge(docs, ratios).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len(repeated), len(words) < 50 or len(repeated) * 100 > len(words) * 50)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge(empty, quality_rules.log_ratios(empty, empty)).count() == 0


def test_texts_unlike_the_trusted_ones_go(spark):
    good = [(i, " ".join(f"word{(i * 7 + j) % 90}" for j in range(80))) for i in range(200)]
    bad = [(1000 + i, " ".join(f"W!{(i * 5 + j) % 70}!" for j in range(80))) for i in range(40)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    ratios = quality_rules.log_ratios(docs, docs.filter("doc_id < 100"))
    kept = {r.doc_id for r in quality_rules.judge(docs, ratios).filter("kept").collect()}
    assert kept == {i for i, _ in good}


def test_every_trusted_text_counts(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 7).alias("text"))
    assert quality_rules.log_ratios(docs, docs) == pytest.approx([0.0] * quality_rules.BUCKETS)


def test_buckets_grow_with_the_corpus(spark):
    # Made-up texts of 2 million words, so of 4 million n-grams.
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("w"), "id", F.lit(" ")), 1000).alias("text"))
    ratios = quality_rules.log_ratios(docs, docs.filter("doc_id < 1000"))
    assert len(ratios) == quality_rules.bucket_count(4_000_000) == 2 * quality_rules.BUCKETS
    assert quality_rules.judge(docs, ratios).filter("(llr > 0) != (doc_id < 1000)").count() < 200
