"""Byte-level BPE encoding and decoding by a file of token ranks.

A text is split by a fixed pattern. Splits that are tokens themselves are resolved at
once by a minimal perfect hash over the vocabulary. The others start as linked single
bytes, and a heap yields the neighbouring pair whose join has the lowest rank.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventweave.llm.perfect_hash import PerfectHash
from eventweave.llm.pieces import PieceEncoder
from eventweave.llm.tables import documents
from eventweave.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Documents encoded at a time within an Arrow batch.
SLICE = 256


def _hash(tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))


class ByteBpe:
    """A vocabulary of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.index = PerfectHash.build(_hash(list(ranks)))
        self.by_number: list[bytes] = [b""] * len(ranks)
        for token, number in zip(ranks, self.index.numbers(_hash(list(ranks)))):
            self.by_number[number] = token
        self.encoder = PieceEncoder(self.encode_splits)
        # All tokens' bytes in the order of their ranks, and where each one starts.
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        lengths = np.zeros(max(tokens, default=-1) + 1, dtype=np.int64)
        lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(tokens.values()), dtype=np.uint8)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_splits(self, splits: Sequence[str]) -> list[bytes]:
        parts = [split.encode() for split in splits]
        out = []
        for part, number in zip(parts, self.index.numbers(_hash(parts)).tolist()):
            whole = number >= 0 and self.by_number[number] == part
            ids = [self.ranks[part]] if whole else self.merge(part)
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out

    def merge(self, part: bytes) -> list[int]:
        """Ranks of the tokens that repeated joining of the best pair leaves."""
        rank = self.ranks.get
        end = len(part)
        after = list(range(1, end + 1))
        before = list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(part[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= end or after[middle] != stop:
                continue  # one of the two has been joined with another since
            after[i], after[middle], before[stop] = stop, -1, i
            if stop < end and (r := rank(part[i:after[stop]])) is not None:
                heapq.heappush(heap, (r, i, after[stop]))
            if i > 0 and (r := rank(part[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < end:
            out.append(self.ranks[part[i:after[i]]])
            i = after[i]
        return out

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[tokens]
        shift = self.starts[tokens] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    return ByteBpe.load(path)


def ranks_path(folder: str | None = None) -> str:
    """The ranks file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _with_column(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())],
                                      names=[*batch.schema.names, name])


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """Add the token ids of whole texts, as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. No text is taken as a special token. A column named
    like ``ids`` is replaced. Every executor reads the ranks file from the same path.
    """
    ship_package(docs.sparkSession)
    path, docs = path or ranks_path(), docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(path).encoder
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                yield _with_column(part, ids, encoder.ids([x or "" for x in part.column(text).to_pylist()]))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.BinaryType())]))


def decode(rows: DataFrame, ids: str = "ids", decoded: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the bytes that token ids stand for; null ids count as none."""
    ship_package(rows.sparkSession)
    path, rows = path or ranks_path(), rows.drop(decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                yield _with_column(part, decoded, [bpe.decode(x or b"") for x in part.column(ids).to_pylist()])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(decoded, T.BinaryType())]))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    encoded = encode(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return decode(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
