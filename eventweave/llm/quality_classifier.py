"""Quality classifier by compression.

One zstandard dictionary is trained on good texts, one on bad texts. A text is compressed
with either, in pieces; the difference of the two sizes, over the text's length, tells which
kind it resembles. A logistic curve fitted on labelled texts that neither dictionary has seen
turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.labels import held_out, labelled_sample
from eventweave.llm.tables import documents, text_or_empty
from eventweave.session import ship_package

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Texts are compressed in pieces of this size. Within one piece later parts match earlier
#: ones instead of the dictionary, so a long piece would be judged by its beginning.
PIECE_BYTES = 4096
#: Share of the sample that trains the dictionaries; the rest fits the curve.
DICTIONARY_SHARE = 2 / 3
#: Documents scored below this are rejected.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, and the curve's slope and intercept.

    Without dictionaries (too few labelled texts to train them) every text scores 0.5.
    """

    good: bytes | None = None
    bad: bytes | None = None
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(x), write_dict_id=False,
                                         write_content_size=False) for x in (self.good, self.bad)]

    def scores(self, texts: Sequence[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * differences(texts, compressors) + self.intercept)))


def compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Total size of the text's pieces, each compressed afresh with the dictionary."""
    return sum(len(compressor.compress(text[i:i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES))


def differences(texts: Sequence[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed size as a bad text less that as a good one, over the length; the inverse
    hyperbolic sine keeps the order and tames the extremes of very short texts."""
    good, bad = compressors
    raw = [(compressed_size(text, bad) - compressed_size(text, good)) / (len(text) + 20) for text in texts]
    return np.arcsinh(np.array(raw, dtype=float) / 0.003)


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with steps that are
    halved until they help; classes that don't overlap would let full steps run away."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(np.logaddexp(0, z).sum() - y @ z + penalty / 2 * w @ w)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (p - y) + penalty * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
    return float(w[0]), float(w[1])


def train(sample: Sequence[tuple[bytes, int]], good_share: float | None = None) -> QualityModel:
    """Fit a model on (text, label) pairs, label 1 for good texts.

    ``good_share`` is the share of good texts outside the sample, if it is another there;
    the curve is shifted to it.
    """
    cut = int(len(sample) * DICTIONARY_SHARE)
    parts = [[text for text, label in sample[:cut] if label == kind and text] for kind in (1, 0)]
    try:
        good, bad = (zstandard.train_dictionary(DICTIONARY_BYTES, part, level=LEVEL).as_bytes() for part in parts)
    except (zstandard.ZstdError, ValueError):  # too few texts, or too little in them
        return QualityModel()
    model = QualityModel(good, bad)
    rest = sample[cut:]
    x = differences([text for text, _ in rest], model.compressors())
    slope, intercept = logistic_fit(x, np.array([label for _, label in rest], dtype=float))
    share = sum(label for _, label in rest) / len(rest)
    if good_share and 0 < share < 1 and good_share < 1:
        intercept += float(np.log(good_share / (1 - good_share)) - np.log(share / (1 - share)))
    return QualityModel(good, bad, max(slope, 0.0), intercept)


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is good; null counts as empty and gets a score too."""
    ship_package(spark)
    if model.good is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = shared.value.compressors()
        for batch in batches:
            yield pd.Series(shared.value.scores([x.encode() for x in batch], compressors), dtype=float)

    return score(text_or_empty(text))


def fitted_on_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> QualityModel:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good_share = labels.filter(~held_out() & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    return train(labelled_sample(docs, labels, "quality"), good_share)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = documents(spark, sf_dir)
    score = quality_score(spark, fitted_on_labels(spark, docs, sf_dir))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier doesn't reject, with their columns as they are."""
    score = quality_score(spark, fitted_on_labels(spark, docs, sf_dir))
    return docs.withColumn("_score", score).filter(F.col("_score") >= THRESHOLD).select(*docs.columns)
