"""Token ids of a corpus in binary shards with constant-time access by document key.

A shard is one row of a Parquet table: the raw ids of a run of documents (little-endian
unsigned 32-bit integers, each document closed by an end id), their keys, and an index. A
minimal perfect hash gives each key a slot, which holds a fingerprint of the key and the
place and number of its ids. Shards follow each other in ascending key order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.fuse_filter import mix
from eventweave.llm.perfect_hash import PerfectHash
from eventweave.llm.pieces import PieceEncoder
from eventweave.llm.tables import documents, scratch_dir
from eventweave.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: A shard is closed once it has this many ids.
SHARD_IDS = 2_000_000
#: Splits whose ids a worker remembers; sorting and packing shards need memory too.
REMEMBERED = 150_000
#: Documents encoded at a time.
SLICE = 1000
#: Stands for a null key.
NULL_KEY = -(2**63)

SLOT = np.dtype([("fingerprint", "<u4"), ("count", "<u4"), ("offset", "<u8")])
SHARD_SCHEMA = "shard long, n_ids long, keys binary, hash binary, slots binary, ids binary"


def _byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in shown else next(others)) for byte in range(256))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    # Splits go straight to the model, so the strings of special tokens are ordinary text.
    merge = Tokenizer.from_file(path).model.tokenize
    letters = np.array([ord(letter) for letter in _byte_letters()], dtype="<u4")

    def encode(splits: Sequence[str]) -> list[bytes]:
        joined = b"\xff".join([split.encode() for split in splits])  # a byte that UTF-8 never has
        written = letters[np.frombuffer(joined, dtype=np.uint8)].tobytes().decode("utf-32-le").split("\xff")
        ids, ends = [], [0]
        for split in written:
            ids += [token.id for token in merge(split)]
            ends.append(4 * len(ids))
        packed = np.array(ids, dtype="<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    return PieceEncoder(encode, REMEMBERED)


def index_keys(keys: np.ndarray) -> np.ndarray:
    """Distinct 64-bit integers for sorted keys; of equal keys each gets its own."""
    first = np.searchsorted(keys, keys)
    return mix(keys.astype(np.uint64)) + (np.arange(len(keys)) - first).astype(np.uint64)


def _fingerprint(hashed: np.ndarray) -> np.ndarray:
    return (mix(hashed, 99) & np.uint64(0xFFFFFFFF)).astype("<u4")


def pack(shard: int, keys: Sequence[int], ids: Sequence[bytes]) -> dict:
    """One shard of documents in ascending key order."""
    hashed = index_keys(np.array(keys, dtype=np.int64))
    index = PerfectHash.build(hashed)
    counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    slots = np.zeros(len(keys), dtype=SLOT)
    at = index.numbers(hashed)
    slots["fingerprint"][at], slots["count"][at] = _fingerprint(hashed), counts
    slots["offset"][at] = np.cumsum(counts) - counts
    return {"shard": shard, "n_ids": int(counts.sum()), "keys": np.array(keys, dtype="<i8").tobytes(),
            "hash": index.to_bytes(), "slots": slots.tobytes(), "ids": b"".join(ids)}


class Shard:
    """Keyed access to one shard's ids."""

    def __init__(self, row: dict):
        self.index, self.ids = PerfectHash.from_bytes(row["hash"]), row["ids"]
        self.slots = np.frombuffer(row["slots"], dtype=SLOT)
        self.keys = np.frombuffer(row["keys"], dtype="<i8")

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The slots of ``index_keys``; a key that isn't in the shard raises KeyError."""
        at = self.index.numbers(hashed)
        slots = self.slots[at] if len(self.slots) else np.zeros(len(at), dtype=SLOT)
        if ((at < 0) | (slots["fingerprint"] != _fingerprint(hashed))).any():
            raise KeyError("no such document in this shard")
        return slots

    def read(self, key: int) -> np.ndarray:
        """The ids of a document, the end id included."""
        (slot,) = self.find(index_keys(np.array([key], dtype=np.int64)))
        return np.frombuffer(self.ids, dtype="<u4", count=int(slot["count"]), offset=4 * int(slot["offset"]))


def write_tokens(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None) -> None:
    """Encode whole texts and write them as shards, in ascending key order.

    Null and empty texts have just the end id. Keys are integers; null keys come first,
    repeated ones follow each other. An empty table gives an empty store.
    """
    ship_package(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = np.array([END_ID], dtype="<u4").tobytes()
    schema = pa.schema([("shard", pa.int64()), ("n_ids", pa.int64()),
                        *[(name, pa.binary()) for name in ("keys", "hash", "slots", "ids")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = piece_encoder(tokenizer), TaskContext.get().partitionId() << 32
        keys, ids, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                keys += [NULL_KEY if x is None else x for x in part.column(0).to_pylist()]
                ids += [x + end for x in encoder.ids([x or "" for x in part.column(1).to_pylist()])]
                size += sum(map(len, ids[len(ids) - len(part):])) // 4
                if size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([pack(shard, keys, ids)], schema)
                    keys, ids, size, shard = [], [], 0, shard + 1
        if keys:
            yield pa.RecordBatch.from_pylist([pack(shard, keys, ids)], schema)

    (docs.select(F.col(key).cast("long"), text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
     .mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_entries(store: DataFrame) -> DataFrame:
    """Look every stored document up: key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, both with the end id."""
    ship_package(store.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                slots = shard.find(index_keys(shard.keys))
                ids = memoryview(shard.ids)
                offsets, counts = slots["offset"].astype(np.int64), slots["count"].astype(np.int64)
                sums = [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(offsets.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), row["shard"])), pa.array(shard.keys, mask=shard.keys == NULL_KEY),
                     pa.array(offsets), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["shard", "key", "offset", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per shard of SHARD_IDS ids.
    starts = store.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    entries = store.mapInArrow(run, "shard long, key long, offset long, n_tokens long, ids_crc32 long")
    return entries.join(starts, "shard").select("key", (F.col("before") + F.col("offset")).alias("start"), "n_tokens",
                                                "ids_crc32")


def store_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents and read them back: place, count and checksum of each."""
    path = scratch_dir(spark, "token-store")
    write_tokens(documents(spark, sf_dir), path)
    return read_entries(spark.read.schema(SHARD_SCHEMA).parquet(path)).withColumnRenamed("key", "doc_id")
