"""Compress vectors to one short code for each of their parts (product quantisation).

Components become integers, so distances are exact. The nearest codebook entry is found by
slicing: each dimension keeps its entries' coordinates sorted, with a bit mask of the
entries before each place. Two look-ups give the mask of the entries within a radius in one
dimension; the masks of all dimensions, ANDed, leave the candidates to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.tables import stored
from eventweave.session import ship_package

#: Integer steps of a component of 1.0.
SCALE = 1024
PARTS = 4
#: Entries of a codebook, at most: their number is written as two hexadecimal digits.
ENTRIES = 256
ROUNDS = 4
#: Vectors measured at a time.
SLICE = 4096


class Codebook:
    """The entries of one part position, indexed for exact nearest-entry searches."""

    def __init__(self, entries: np.ndarray):
        count, dims = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        own = np.zeros((count, -(-count // 64)), dtype=np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        #: By dimension and place: the entries with smaller coordinates than the one there.
        self.before = np.zeros((dims, count + 1, own.shape[1]), dtype=np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(own[order], axis=1)
        self.radius = self._typical_gap()

    def _typical_gap(self) -> int:
        """Half of the entries have another one within this distance."""
        gaps = [np.delete(((self.entries - entry) ** 2).sum(axis=1), i).min(initial=2**62)
                for i, entry in enumerate(self.entries)]
        return int(np.sqrt(np.median(gaps)))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries within ``radius`` of each point in every dimension."""
        masks = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for sorted_entries, before, x in zip(self.coordinates, self.before, points.T):
            masks &= (before[np.searchsorted(sorted_entries, x + radius, side="right")]
                      ^ before[np.searchsorted(sorted_entries, x - radius, side="left")])
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each point; of equally near
        ones the first."""
        # Floating point is faster, and exact as long as no sum of products leaves its range.
        largest = max(int(np.abs(x).max(initial=0)) for x in (points, self.entries)) ** 2 * points.shape[1]
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        x, entries = points.astype(kind), self.entries.astype(kind)
        squares, entry_squares = (points ** 2).sum(axis=1), (self.entries ** 2).sum(axis=1).tolist()
        best, distance = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.iinfo(np.int64).max)
        radius, measured = np.full(len(points), self.radius), np.zeros((len(points), self.before.shape[2]), dtype=np.uint64)
        left = np.arange(len(points))
        while len(left):
            masks = self.within(points[left], radius[left]) & ~measured[left]
            measured[left] |= masks
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little").T.astype(bool, order="C")
            own, nearest, score = x[left], best[left], distance[left] - squares[left]
            again = (distance[left] < np.iinfo(np.int64).max).any()
            for number, (entry, square) in enumerate(zip(entries, entry_squares)):
                at = np.flatnonzero(bits[number])
                # The squared distance, less the point's own square.
                away, before = square - 2 * (own[at] @ entry).astype(np.int64), score[at]
                nearer = away < before
                if again:
                    nearer |= (away == before) & (number < nearest[at])
                at = at[nearer]
                nearest[at], score[at] = number, away[nearer]
            best[left], distance[left] = nearest, score + squares[left]
            # An entry outside the radius is further away than it. Where the best candidate is
            # too, its own distance is the radius that settles the search.
            left = left[distance[left] > radius[left] ** 2]
            reach = np.sqrt(distance[left].astype(float)).astype(np.int64) + 1
            radius[left] = np.minimum(reach, 4 * radius[left] + 1)
        return best, distance


def largest_component(length: int) -> int:
    """The largest integer component whose distances in vectors of this length fit in 64 bits."""
    return min(2**31 - 1, int((2**61 / max(1, length)) ** 0.5))


def as_integers(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, ``keep``, values): each component x as floor(SCALE * x).

    Left out are null vectors, those with null or non-finite components, and those of
    another than the most common length (of equally common ones the longest). Larger
    components than ``largest_component`` are taken as that.
    """
    sizes = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    length = common.n if common else 0
    top = largest_component(length)
    damaged = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    values = F.transform(vector, lambda x: F.greatest(F.lit(-top), F.least(
        F.lit(top), F.floor(x.cast("double") * SCALE))).cast("int"))
    return vectors.filter((F.size(vector) == length) & ~damaged & F.lit(length > 0)).select(key, *keep, values.alias("values"))


def _parts(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The values of all vectors, cut into parts."""
    values = batch.column("values").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
    return np.array_split(values, PARTS, axis=1)


def _assigned(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its values, nearest entries and their distances."""
    for part, book in zip(_parts(batch), books):
        found = [book.nearest(part[i:i + SLICE]) for i in range(0, len(part), SLICE)]
        yield part, *(np.concatenate(x) for x in zip(*found))


def _sums(values: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(part, entry, n, sums): the number of nearest parts of each entry, and their sums."""
    shared = values.sparkSession.sparkContext.broadcast(books)
    dims = max(book.shape[1] for book in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = [Codebook(book) for book in shared.value]
        counts = np.zeros((PARTS, ENTRIES), dtype=np.int64)
        sums = np.zeros((PARTS, ENTRIES, dims), dtype=np.int64)
        for batch in batches:
            for i, (part, entry, _) in enumerate(_assigned(batch, indexed)):
                counts[i] += np.bincount(entry, minlength=ENTRIES)
                np.add.at(sums[i][:, :part.shape[1]], entry, part)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "sums"])

    found = values.select("values").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    return found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dims)]).alias("sums"))


def learn_codebooks(values: DataFrame, key: str = "vec_id", rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part position, from the rows of ``as_integers``.

    Codebooks start as the parts of the ENTRIES smallest keys (null keys last). Each round
    moves every entry to the mean, rounded down, of all parts nearest to it; an entry that
    no part is nearest to stays. Only codebooks and their sums pass through the driver.
    """
    ship_package(values.sparkSession)
    first = values.orderBy(F.col(key).asc_nulls_last(), "values").limit(ENTRIES).select("values").collect()
    if not first:
        return []
    books = np.array_split(np.array([row["values"] for row in first], dtype=np.int64), PARTS, axis=1)
    for _ in range(rounds):
        for row in _sums(values, books).collect():
            book = books[row.part]
            book[row.entry] = np.array(row.sums[:book.shape[1]]) // row.n
    return books


def encode(values: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Replace ``values`` by ``code`` (the nearest entry of each part, two hexadecimal digits
    each) and ``error`` (the squared distance to what the code stands for)."""
    ship_package(values.sparkSession)
    shared = values.sparkSession.sparkContext.broadcast(books)
    others = values.drop("values")
    names = others.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = [Codebook(book) for book in shared.value]
        for batch in batches:
            if len(batch):
                _, entries, errors = zip(*_assigned(batch, indexed))
                codes = [row.tobytes().hex() for row in np.stack(entries, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(codes), pa.array(sum(errors))],
                                                 names=[*names, "code", "error"])

    return values.mapInArrow(run, others.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema)


def decode(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, with the error of each label's vectors together."""
    values = stored(as_integers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), keep=("label",)), "vector-values")
    books = learn_codebooks(values)
    coded = stored(encode(values, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
