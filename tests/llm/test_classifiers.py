"""Classifiers on held-out labels, and on texts and tables of odd shape."""

import os
import random

import pytest
from pyspark.sql import functions as F

from eventweave.llm import quality_classifier, toxicity
from eventweave.llm.labels import held_out, labelled_sample


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def held_out_auc(spark, scored, tables, label):
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(F.col(label).isNotNull())
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", label).collect()
    positive, negative = ([r.score for r in rows if r[label] == kind] for kind in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (len(positive) * len(negative))


def test_quality_on_held_out_labels(spark, tables):
    scored = quality_classifier.score_documents(spark, tables).cache()
    assert held_out_auc(spark, scored, tables, "quality") > 0.95
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_long_texts_are_judged_as_short_ones():
    # Made-up texts: each kind draws its words from a vocabulary of its own.
    rng = random.Random(1)
    vocabularies = [["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(3000)] for _ in range(2)]
    text = lambda kind, words: " ".join(rng.choices(vocabularies[kind], k=words)).encode()
    model = quality_classifier.train([(text(i % 2, 200), i % 2) for i in range(1200)])
    compressors = model.compressors()
    short = quality_classifier.differences([text(0, 200), text(1, 200)], compressors)
    long = quality_classifier.differences([text(0, 400_000), text(1, 400_000)], compressors)
    assert long == pytest.approx(short, rel=0.2)


def test_toxicity_on_held_out_labels(spark, tables):
    scored = toxicity.score_documents(spark, tables).cache()
    assert held_out_auc(spark, scored, tables, "toxic") > 0.9
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


@pytest.mark.parametrize("module", [quality_classifier, toxicity])
def test_odd_texts_get_a_score(spark, docs, empty, module):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = module.train(labelled_sample(docs, labels, "label"))
    score = getattr(module, "quality_score" if module is quality_classifier else "toxicity_score")(spark, model)
    assert docs.select(score.alias("s")).filter("s between 0 and 1").count() == docs.count()
    assert empty.select(score.alias("s")).count() == 0


@pytest.mark.parametrize("module", [quality_classifier, toxicity])
def test_no_labels_give_an_even_score(spark, docs, module):
    model = module.train([])
    score = getattr(module, "quality_score" if module is quality_classifier else "toxicity_score")(spark, model)
    assert {r.s for r in docs.select(score.alias("s")).collect()} == {0.5}


def test_samples_leave_held_out_labels_alone(docs):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    usable = docs.filter(~held_out()).count()
    assert 0 < usable < docs.count()
    assert len(labelled_sample(docs, labels, "label")) == usable
    assert len(labelled_sample(docs, labels, "label", per_class=5)) == 5
