"""Find and remove the texts of benchmarks in a corpus.

The word n-grams (windows) of all benchmark texts form a set of hashes that every executor
gets. One pass over the corpus hashes each document's windows and looks them up. What the
set seems to hold is then compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventweave.llm.blocks import text_bytes
from eventweave.llm.hashing import NOT_ALNUM, slices, word_hashes
from eventweave.llm.tables import documents, pieces, stored
from eventweave.session import ship_package

#: Words of a window.
WIDTH = 10
#: Benchmark text whose windows are broadcast at once, in bytes. Larger benchmarks take one
#: pass over the corpus for each part of this size.
PART_BYTES = 8 << 20
#: A longer text is hashed in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
#: Documents searched at a time.
SLICE = 512

_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_STEP = np.uint64(0xD6E8FEB86659FD93)

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                     T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _hashes(texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the number of the first one, all word hashes, and the words of each."""
    for start, end in slices(texts):
        if end - start > 1:
            hashes, _, counts = word_hashes(texts[start:end], NOT_ALNUM)
        else:
            hashes = np.concatenate([word_hashes([piece], NOT_ALNUM)[0] for piece in pieces(texts[start], _SEPARATOR, PIECE_BYTES)])
            counts = np.array([len(hashes)])
        yield start, hashes, counts


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    windows = max(0, len(hashes) - width + 1)
    out = np.zeros(windows, dtype=np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i:i + windows]
    return out


def _word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    word = np.concatenate([[False], ~NOT_ALNUM[np.frombuffer(text, dtype=np.uint8)], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


class WindowSet:
    """The windows of benchmark texts of one width: sorted hashes, each with its item and place."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.places = hashes[order], items[order], places[order]
        #: Whether any hash has these leading bits, which settles most look-ups.
        self.shift = np.uint64(64 - max(16, len(hashes).bit_length() + 4))
        self.leads = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.leads[hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` holds values of the set."""
        at = np.flatnonzero(self.leads[hashes >> self.shift])
        found = np.searchsorted(self.hashes, hashes[at])
        return at[self.hashes[np.minimum(found, len(self.hashes) - 1)] == hashes[at]]


class Benchmark:
    """Benchmark items that texts are searched for."""

    def __init__(self, ids: Sequence[str], texts: Sequence[bytes], width: int):
        self.ids = ids
        self.words = [_SEPARATOR.sub(b" ", text.lower()).split() for text in texts]
        parts = defaultdict(list)
        for item, words in enumerate(self.words):
            if words:
                size = min(width, len(words))
                hashes = _window_hashes(word_hashes([b" ".join(words)], NOT_ALNUM)[0], size)
                parts[size].append((hashes, np.full(len(hashes), item), np.arange(len(hashes))))
        self.sets = {size: WindowSet(*map(np.concatenate, zip(*found))) for size, found in parts.items()}

    def search(self, texts: Sequence[bytes], known: Sequence[dict | None]) -> list[dict]:
        """What each text holds of the items, added to what is ``known`` of it (rows of FOUND)."""
        out = []
        for first, hashes, counts in _hashes(texts):
            ends = np.cumsum(counts)
            places = defaultdict(list)
            for size, windows in self.sets.items():
                rolled = _window_hashes(hashes, size)
                at = windows.find(rolled)
                text = np.searchsorted(ends, at, side="right")
                inside = at + size <= ends[text]
                for i, word, value in zip(text[inside].tolist(), at[inside].tolist(), rolled[at[inside]]):
                    places[i].append((size, word - int(ends[i] - counts[i]), value))
            for i, count in enumerate(counts.tolist()):
                before = known[first + i] or {"n_words": count, "n_hit": 0, "spans": [], "items": []}
                out.append(self._verified(texts[first + i], places[i], before) if i in places else before)
        return out

    def _verified(self, text: bytes, places: list[tuple[int, int, np.uint64]], before: dict) -> dict:
        starts, ends = _word_edges(text)
        text_lower = text.lower()
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        for span in before["spans"]:
            change[np.searchsorted(starts, span["start"])] += 1
            change[np.searchsorted(starts, span["end"])] -= 1
        items, holders = set(before["items"]), {}
        for size, word, value in places:
            run = [text_lower[a:b] for a, b in zip(starts[word:word + size].tolist(), ends[word:word + size].tolist())]
            key = b" ".join(run)
            if key not in holders:
                holders[key] = self._holders(self.sets[size], value, run)
                items |= holders[key]
            if holders[key]:
                change[word] += 1
                change[word + size] -= 1
        hit = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in edges]
        return {"n_words": len(starts), "n_hit": int(hit.sum()), "spans": spans, "items": sorted(items)}

    def _holders(self, windows: WindowSet, value: np.uint64, run: list[bytes]) -> set[str]:
        """Ids of the items that hold these words at a place with this hash."""
        same = slice(*(np.searchsorted(windows.hashes, value, side=side) for side in ("left", "right")))
        return {self.ids[item] for item, place in zip(windows.items[same].tolist(), windows.places[same].tolist())
                if self.words[item][place:place + len(run)] == run}


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", width: int = WIDTH, part_bytes: int = PART_BYTES,
               keep: Sequence[str] | None = None) -> DataFrame:
    """Search whole texts for every run of ``width`` words of the items.

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as a-z. An item of
    fewer words is searched for as a whole. Null and empty texts have no words, and items
    without words are never found. Items with equal ids count as one; a null id is written
    ``null``.

    Returns one row per document, repeated rows included: ``row`` (its columns, or those
    named in ``keep``), ``n_words``, ``n_hit`` (words in any occurrence), ``spans`` (the runs of those words, as UTF-8 byte
    ranges) and ``items`` (ids of the items found, sorted).
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = text_bytes(items, item_text) // part_bytes + 1
    found = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text).alias("text"),
                        F.lit(None).cast(FOUND).alias("found"))
    names = F.coalesce(F.col(item_key).cast("string"), F.lit("null"))
    for part in range(parts):
        # A part holds about part_bytes of text, or one longer item.
        rows = (items.filter(F.pmod(F.xxhash64(item_key, item_text), F.lit(parts)) == part)
                .select(names.alias("id"), F.coalesce(item_text, F.lit("")).alias("text")).collect())
        benchmark = spark.sparkContext.broadcast(Benchmark([r.id for r in rows], [r.text.encode() for r in rows], width))
        found = _search(found if part == 0 else stored(found, "decontamination"), benchmark, last=part == parts - 1)
    return found.select("row", "found.*")


def _search(docs: DataFrame, benchmark, last: bool) -> DataFrame:
    """Fill ``found`` in; the last search leaves ``text`` out."""
    names = ["row", "found"] if last else ["row", "text", "found"]
    found_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                texts = [x or b"" for x in part.column("text").cast(pa.binary()).to_pylist()]
                found = benchmark.value.search(texts, part.column("found").to_pylist())
                yield pa.RecordBatch.from_arrays([*map(part.column, names[:-1]), pa.array(found, found_type)], names=names)

    return docs.mapInArrow(run, docs.select(names).schema)


def drop_documents(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no item occurs (see ``find_items``)."""
    return find_items(docs, items, text, **options).filter("n_hit = 0").select("row.*")


def cut_passages(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, without the passages that items share with them (see ``find_items``)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for value, removed in zip(texts, spans):
            if value is not None and len(removed):
                raw, at = value.encode(), [0, *(edge for span in removed for edge in (span["start"], span["end"])), None]
                value = b"".join(raw[a:b] for a, b in zip(at[::2], at[1::2])).decode()
            kept.append(value)
        return pd.Series(kept, dtype=object)

    found = find_items(docs, items, text, **options)
    return found.withColumn("row", F.col("row").withField(f"`{text}`", cut(f"row.{text}", "spans"))).select("row.*")


def report_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document occurs in the ``benchmark`` table, and from how many items."""
    found = find_items(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
