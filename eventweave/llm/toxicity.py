"""Toxicity classifier: a small convolutional network over hashed words.

Words index a table of embeddings by hash; a word's vector is the sum of its own row and
the row of its first letters, so unseen forms of known words are understood. Filters of several widths slide over a text,
each keeps its strongest response anywhere in the text, and a linear layer weighs these.
The network is trained in numpy on a bounded sample of labelled texts. The language of a
text is told from its function words, and each language has its own logistic curve, which
puts that language's decision threshold at a score of 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.fuse_filter import mix
from eventweave.llm.hashing import NOT_ALNUM, slices, word_hashes
from eventweave.llm.labels import held_out, labelled_sample
from eventweave.llm.quality_classifier import logistic_fit
from eventweave.llm.tables import documents, text_or_empty
from eventweave.session import ship_package

TABLE_BITS = 17
DIMENSIONS = 4
#: Bytes of a word's beginning that have a row of their own.
HEAD = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 6
#: Share of the sample that trains the network; the rest fits the curves.
TRAINING_SHARE = 0.75
RATE = 0.05
#: Fewer sampled texts of a class than this, and a language shares the common curve.
MIN_PER_LANGUAGE = 20
THRESHOLD = 0.5

#: Frequent function words, by language.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for with",
    "de": "der die und den von zu mit das des nicht",
    "fr": "le les des et est une du dans qui sur",
    "es": "el los y del las por con una para como",
}


@dataclass
class ToxicityModel:
    """Embeddings, one kernel per width (width x dimensions x filters), output weights, and
    the curve (slope, intercept) of each language, the last one for texts of none."""

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    weights: np.ndarray
    curves: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        out = np.zeros(len(texts))
        for start, end in slices(texts):
            words, counts = hashed_words(texts[start:end])
            pooled, _ = pool(vectors(self.embeddings, words), counts, self.kernels)
            slope, intercept = self.curves[languages(words, counts)].T
            out[start:end] = 1 / (1 + np.exp(-(slope * (pooled @ self.weights) + intercept)))
        return out


def hashed_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words of the texts (own row, row of the beginning), and the words
    per text. Row 0 pads: each text is followed by as many pads as the widest filter
    reaches, so no filter spans two texts."""
    hashes, heads, counts = word_hashes(texts, NOT_ALNUM, HEAD)
    rows = (np.stack([hashes, mix(heads, 1)]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    pads = max(WIDTHS)
    padded = np.zeros((2, len(hashes) + pads * len(texts)), dtype=np.int64)
    padded[:, np.arange(len(hashes)) + pads * np.repeat(np.arange(len(texts)), counts)] = np.maximum(rows, 1)
    return padded, counts + pads


def vectors(embeddings: np.ndarray, words: np.ndarray) -> np.ndarray:
    return embeddings[words[0]] + embeddings[words[1]]


_WORD_LANGUAGE = np.full(1 << TABLE_BITS, len(FUNCTION_WORDS))
for _i, _words in enumerate(FUNCTION_WORDS.values()):
    _WORD_LANGUAGE[hashed_words([_words.encode()])[0][0]] = _i
_WORD_LANGUAGE[0] = len(FUNCTION_WORDS)


def languages(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Index of the language most of a text's function words belong to, else the last one."""
    kinds = len(FUNCTION_WORDS) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    votes = np.bincount(text * kinds + _WORD_LANGUAGE[words[0]], minlength=len(counts) * kinds).reshape(-1, kinds)
    return np.where(votes[:, :-1].any(axis=1), votes[:, :-1].argmax(axis=1), kinds - 1)


def pool(inputs: np.ndarray, counts: np.ndarray, kernels: list[np.ndarray],
         places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Every filter's strongest response in each text, and if asked the place of it."""
    starts = np.cumsum(counts) - counts
    pooled, where = [], []
    for kernel in kernels:
        total = np.einsum("nd,df->nf", inputs, kernel[0])
        for i in range(1, len(kernel)):
            total[:-i] += np.einsum("nd,df->nf", inputs[i:], kernel[i])
        best = np.maximum.reduceat(total, starts, axis=0)
        pooled.append(best)
        if places:
            at = np.where(total == np.repeat(best, counts, axis=0), np.arange(len(total))[:, None], len(total))
            where.append(np.minimum.reduceat(at, starts, axis=0))
    return np.concatenate(pooled, axis=1), where


def train(sample: Sequence[tuple[bytes, int]], seed: int = 0) -> ToxicityModel:
    """Fit the network on (text, label) pairs, label 1 for toxic texts.

    Embeddings start from how much more often a word occurs in toxic texts, which gives the
    first filters a direction to follow; the rest is random.
    """
    rng = np.random.default_rng(seed)
    size = 1 << TABLE_BITS
    texts, labels = [text for text, _ in sample], np.array([label for _, label in sample], dtype=float)
    embeddings = rng.normal(0, 0.05, (size, DIMENSIONS)).astype(np.float32)
    kernels = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for kernel in kernels:
        kernel[:, 0] = np.abs(kernel[:, 0]) + 1 / len(kernel)
    weights = np.full(len(WIDTHS) * FILTERS, 0.2)
    curves = np.zeros((len(FUNCTION_WORDS) + 1, 2))
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(embeddings, kernels, weights, curves)

    cut = int(len(texts) * TRAINING_SHARE)
    batches = []
    seen = np.zeros((2, size))
    for start, end in slices(texts[:cut], 1 << 18):
        words, counts = hashed_words(texts[start:end])
        batches.append((words, counts, labels[start:end]))
        pairs = np.unique(np.repeat(np.arange(start, end), counts) * size + words)  # both kinds of rows
        kind = labels[pairs // size].astype(int)
        np.add.at(seen, (kind, pairs % size), 1)
    share = (seen + 0.5) / (np.bincount(labels[:cut].astype(int), minlength=2)[:, None] + 1)
    support = seen.sum(axis=0) / (seen.sum(axis=0) + 3)
    embeddings[:, 0] = support * np.log(share[1] / share[0]) / 2
    embeddings[0] = 0

    bias = 0.0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(batches)):
            words, counts, target = batches[i]
            pooled, where = pool(vectors(embeddings, words), counts, kernels, places=True)
            error = 1 / (1 + np.exp(-(pooled @ weights + bias))) - target
            error /= len(target)
            upstream = error[:, None] * weights
            weights -= RATE * 10 * (pooled.T @ error)
            bias -= RATE * 10 * error.sum()
            for j, kernel in enumerate(kernels):
                up = upstream[:, j * FILTERS:(j + 1) * FILTERS]
                for o in range(len(kernel)):
                    rows = words[:, np.minimum(where[j] + o, words.shape[1] - 1)]
                    at = vectors(embeddings, rows)
                    change = up[:, :, None] * kernel[o].T[None]
                    kernel[o] -= RATE * np.einsum("tf,tfd->df", up, at)
                    np.subtract.at(embeddings, rows, RATE * 10 * change[None])
            embeddings[0] = 0

    outputs, spoken, labels = np.zeros(len(texts) - cut), np.zeros(len(texts) - cut, dtype=int), labels[cut:]
    for start, end in slices(texts[cut:]):
        words, counts = hashed_words(texts[cut + start:cut + end])
        outputs[start:end] = pool(vectors(embeddings, words), counts, kernels)[0] @ weights
        spoken[start:end] = languages(words, counts)
    curves[:] = logistic_fit(outputs, labels)
    for language in range(len(FUNCTION_WORDS)):
        mine = spoken == language
        if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= MIN_PER_LANGUAGE:
            curves[language] = logistic_fit(outputs[mine], labels[mine])
    return ToxicityModel(embeddings, kernels, weights, curves)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic; null counts as empty and gets a score too."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores([x.encode() for x in batch]), dtype=float)

    return score(text_or_empty(text))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(labelled_sample(docs, labels, "toxic"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
