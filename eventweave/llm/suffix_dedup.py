"""Remove passages that an earlier document already holds, byte by byte and exactly.

A byte goes if some string of LENGTH bytes around it also starts in a document with a
smaller key. Not every suffix needs sorting to find these strings. In each string, the
short substring with the lowest hash is its anchor, and equal strings have equal anchors
at equal places, so only the suffixes that start at anchors matter: about one in twenty.

1. A string around an anchor holds SIDE more bytes before or behind it. Count in how many
   documents either occurs; where both are a document's own, the anchor is done.
2. Every block of documents sorts the suffixes at the other anchors, each followed by the
   text before it. Copies within a block leave only their smallest key. The sorted runs
   travel front-coded, by ranges of anchors.
3. For each range, the runs are merged by a loser tree that never compares a known common
   prefix again, and each string's smallest key is found among neighbours that share an
   anchor.
4. The blocks get back which of their strings an earlier document has, and cut them out.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.blocks import (counts_in_order, counts_over_blocks, in_blocks, range_of, squeeze, text_bytes,
                                   unsqueeze, value_ranges)
from eventweave.llm.fuse_filter import mix
from eventweave.llm.hashing import powers, slices
from eventweave.llm.lcp_merge import front_code, merge
from eventweave.llm.tables import documents
from eventweave.session import ship_package

#: Bytes of the strings that are looked for.
LENGTH = 50
#: Bytes of an anchor.
ANCHOR = 16
#: Anchors that a string has to choose from; also the places an anchor can have in it.
PLACES = LENGTH - ANCHOR + 1
#: Bytes next to the anchor, before or behind it, that any string around it holds.
SIDE = (LENGTH - ANCHOR + 1) // 2
#: A record: the text from the anchor on, the text before it backwards, and both lengths.
WIDTH = LENGTH + PLACES - 1 + 2

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LAST = np.iinfo(np.int64).max


@dataclass
class Anchors:
    """Anchors of several texts: text number, place in the text, the first and last start of
    the strings it stands for, the hash of its bytes, and the hashes of these with SIDE bytes
    before and behind (0 where the text has fewer)."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    value: np.ndarray
    before: np.ndarray
    behind: np.ndarray

    def take(self, which: np.ndarray) -> Anchors:
        return Anchors(*(getattr(self, field.name)[which] for field in fields(self)))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    size, out = 1, values
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[:len(values) - width + 1], out[width - size:]) if size < width else out


def find_anchors(texts: list[bytes]) -> Anchors:
    parts = [_slice_anchors(texts[start:end], start) for start, end in slices(texts)]
    if not parts:
        parts = [Anchors(*[np.zeros(0, dtype=np.int64)] * 4, *[np.zeros(0, dtype=np.uint64)] * 3)]
    return Anchors(*(np.concatenate([getattr(part, field.name) for part in parts]) for field in fields(Anchors)))


def _slice_anchors(texts: list[bytes], number: int) -> Anchors:
    raw = np.frombuffer(b"\n".join(texts) + b"\n" * LENGTH, dtype=np.uint8)
    lengths = np.array([len(text) for text in texts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    power, inverse = powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)], out=sums[1:])
    value = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(raw) - ANCHOR + 1])
    height = (value >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    lowest = _sliding(height, PLACES, np.minimum)
    edges = np.zeros(len(lowest) + 1, dtype=np.int8)  # strings start where they fit into a text
    fits = lengths >= LENGTH
    edges[begins[fits]] += 1
    edges[(begins + lengths - LENGTH + 1)[fits]] -= 1
    starts = np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))
    chosen = np.zeros_like(lowest)
    chosen[starts] = lowest[starts]
    around = _sliding(np.concatenate([np.zeros(PLACES - 1, dtype=np.uint32), chosen]), PLACES, np.maximum)
    low = height[:len(around)] == around
    places = np.flatnonzero(low)
    # The anchor is the leftmost lowest one: the next low place, or one further on if that
    # was the lowest for earlier strings only.
    index = (np.cumsum(low) - low)[starts]
    while len(wrong := np.flatnonzero(height[places[index]] != lowest[starts])):
        index[wrong] += 1
    new = np.flatnonzero(np.diff(index, prepend=-1))
    at, first = places[index[new]], starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else first
    text = np.searchsorted(begins, first, side="right") - 1

    def with_side(start: np.ndarray, seed: int) -> np.ndarray:
        whole = np.flatnonzero((start >= begins[text]) & (start + ANCHOR + SIDE <= begins[text] + lengths[text]))
        out, start = np.zeros(len(start), dtype=np.uint64), start[whole]
        out[whole] = mix((sums[start + ANCHOR + SIDE] - sums[start]) * inverse[start], seed) | np.uint64(1)
        return out

    # Anchors have low hashes by their choice; mixed again, they spread over all ranges.
    return Anchors(text + number, at - begins[text], first - begins[text], last - begins[text], mix(value[at], 4),
                   with_side(at - SIDE, 2), with_side(at, 3))


def side_counts(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the anchors with a side, and in how many texts each occurs."""
    value, text = np.concatenate([anchors.before, anchors.behind]), np.tile(anchors.text, 2)
    order = np.lexsort((text, value))
    order = order[value[order] > 0]
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return np.unique(value[new], return_counts=True)


@dataclass
class Run:
    """A block's sorted records at shared anchors, with the smallest key of each, and for
    every such anchor its record."""

    anchors: Anchors
    record_of: np.ndarray
    records: np.ndarray
    keys: np.ndarray
    cuts: np.ndarray


def sorted_run(texts: list[bytes], keys: np.ndarray, counts: np.ndarray, ranges: int) -> Run:
    anchors = find_anchors(texts)
    known = np.concatenate([np.zeros(1, dtype=np.uint64), side_counts(anchors)[0]])
    often = np.concatenate([np.zeros(1, dtype=counts.dtype), counts])
    anchors = anchors.take(np.maximum(often[np.searchsorted(known, anchors.before)],
                                      often[np.searchsorted(known, anchors.behind)]) > 1)
    raw = np.frombuffer(b"\0" * PLACES + b"".join(texts) + b"\0" * LENGTH, dtype=np.uint8)
    begins = np.cumsum([PLACES, *map(len, texts)])
    at = begins[anchors.text] + anchors.at
    n = len(at)
    right, left = anchors.last + LENGTH - anchors.at, anchors.at - anchors.first
    records = np.zeros((n, WIDTH), dtype=np.uint8)
    for i in range(LENGTH):
        records[:, i] = np.where(i < right, raw[at + i], 0)
    for i in range(PLACES - 1):
        records[:, LENGTH + i] = np.where(i < left, raw[at - 1 - i], 0)
    records[:, -2], records[:, -1] = right, left
    places = range_of(anchors.value, ranges)
    order = np.argsort(records.view(f"V{WIDTH}").ravel(), kind="stable")
    order = order[np.argsort(places[order], kind="stable")]
    new = np.ones(n, dtype=bool)
    new[1:] = (records[order[1:]] != records[order[:-1]]).any(axis=1)
    record_of = np.empty(n, dtype=np.int64)
    record_of[order] = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    smallest = np.minimum.reduceat(keys[anchors.text[order]], heads) if n else np.zeros(0, dtype=np.int64)
    cuts = np.searchsorted(places[order[heads]], np.arange(ranges + 1))
    return Run(anchors, record_of, records[order[heads]], smallest, cuts)


def merged(runs: list[tuple[list[int], bytes]], lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct records of all runs in order, what each shares with the one before, and for
    every record of every run its place among them."""
    found: list[bytes] = []
    shared, where = [], [[] for _ in runs]
    for run, common, record in merge(runs, WIDTH):
        if common < WIDTH or not found:
            found.append(record)
            shared.append(common)
        where[run].append(len(found) - 1)
    return (np.frombuffer(b"".join(found), dtype=np.uint8).reshape(-1, WIDTH), np.array(shared, dtype=np.int64),
            np.concatenate([np.zeros(0, dtype=np.int64), *(np.array(x, dtype=np.int64) for x in where)]))


def earlier_holders(records: np.ndarray, shared: np.ndarray, place: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For every run's records, the set of places (as bits) the anchor has in strings that a
    document with a smaller key than the record's also holds."""
    least = np.full(len(records), _LAST)
    np.minimum.at(least, place, keys)
    bits = np.where(keys > least[place], ~np.uint64(0), np.uint64(0))
    follows = shared >= ANCHOR
    related = np.flatnonzero(follows | np.append(follows[1:], False))  # others have their anchor alone
    if not len(related):
        return bits
    text, least = records[related], least[related]
    right, left = text[:, -2], text[:, -1]
    number = np.full(len(records), -1)
    number[related] = np.arange(len(related))
    mine = np.flatnonzero(number[place] >= 0)
    power = powers(LENGTH)[0]
    window = np.zeros(len(text), dtype=np.uint64)
    for i in range(LENGTH):
        window += _BYTE_VALUES[text[:, i]] * power[i]
    for before in range(PLACES):
        if before:  # one byte further to the left
            window = (_BYTE_VALUES[text[:, LENGTH + before - 1]]
                      + power[1] * (window - _BYTE_VALUES[text[:, LENGTH - before]] * power[LENGTH - 1]))
        there = np.flatnonzero((left >= before) & (right >= LENGTH - before))
        if len(there):
            _, same = np.unique(window[there], return_inverse=True)
            first = np.full(same.max() + 1, _LAST)
            np.minimum.at(first, same, least[there])
            holder = np.full(len(text), _LAST)
            holder[there] = first[same]
            bits[mine] |= (holder[number[place[mine]]] < keys[mine]).astype(np.uint64) << np.uint64(before)
    return bits


def covered_bytes(texts: list[bytes], run: Run, keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which bytes of the texts, joined by one byte each, lie in a string to remove."""
    lengths = np.array([len(text) for text in texts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    a = run.anchors
    held = np.where(keys[a.text] > run.keys[run.record_of], ~np.uint64(0), bits[run.record_of])
    total = int(lengths.sum()) + len(texts)
    starts = np.zeros(total + LENGTH, dtype=bool)
    for before in range(PLACES):
        start = a.at - before
        hit = (start >= a.first) & (start <= a.last) & (held >> np.uint64(before) & np.uint64(1)).astype(bool)
        starts[begins[a.text[hit]] + start[hit]] = True
    seen = np.cumsum(starts, dtype=np.int32)
    seen[LENGTH:] -= seen[:-LENGTH].copy()
    return seen[:total] > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, spans, kept) of every document: the removed byte ranges (start, end) and
    the remaining bytes.

    Texts are taken as UTF-8, null as empty. Keys are integers; a null key is larger than
    all others. Rows with equal keys remove nothing from each other. Texts shorter than
    LENGTH stay as they are.
    """
    ship_package(docs.sparkSession)
    size = text_bytes(docs, text)
    ranges = value_ranges(size)
    blocks = in_blocks(docs.withColumn(key, F.col(key).cast("long")), key, text, size)

    def block(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
        return ([(x or "").encode() for x in table.column("text").to_pylist()],
                table.column("key").fill_null(_LAST).to_numpy())

    def anchors_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return side_counts(find_anchors(block(table)[0]))

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        run = sorted_run(*block(table), counts_in_order(answers), ranges)
        rows = []
        for i in range(ranges):
            part = slice(run.cuts[i], run.cuts[i + 1])
            if part.start < part.stop:
                shared, rest = front_code(run.records[part])
                rows.append({"range": i, "block": table.column("block")[0].as_py(), "shared": shared.tobytes(),
                             "rest": rest, "keys": squeeze(run.keys[part])})
        return pa.Table.from_pylist(rows, pa.schema([("range", pa.int32()), ("block", pa.int64()), ("shared", pa.binary()),
                                                     ("rest", pa.binary()), ("keys", pa.binary())]))

    def combine(table: pa.Table) -> pa.Table:
        runs = [(list(a), b) for a, b in zip(table.column("shared").to_pylist(), table.column("rest").to_pylist())]
        lengths = [len(shared) for shared, _ in runs]
        keys = np.concatenate([unsqueeze(x, "<i8") for x in table.column("keys").to_pylist()])
        bits = earlier_holders(*merged(runs, lengths), keys)
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "bits": pa.array([squeeze(x) for x in np.split(bits, np.cumsum(lengths)[:-1])], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, keys = block(table)
        counts = counts_in_order(answers.filter(answers.column("counts").is_valid()))
        rows = sorted(answers.filter(answers.column("bits").is_valid()).select(["range", "bits"]).to_pylist(),
                      key=lambda row: row["range"])
        bits = np.concatenate([np.zeros(0, dtype=np.uint64), *(unsqueeze(row["bits"], "<u8") for row in rows)])
        covered = covered_bytes(texts, sorted_run(texts, keys, counts, ranges), keys, bits)
        spans, kept, begin = [], [], 0
        for text in texts:
            mine = covered[begin:begin + len(text)]
            edges = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(text, dtype=np.uint8)[~mine].tobytes() if len(edges) else text)
            begin += len(text) + 1
        return pa.table({"key": table.column("key"), "n_bytes": pa.array([len(x) for x in texts], pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.binary())})

    counts = counts_over_blocks(blocks, anchors_of, size)
    runs = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        send, "range int, block long, shared binary, rest binary, keys binary")
    bits = runs.groupBy("range").applyInArrow(combine, "block long, range int, bits binary")
    answers = counts.unionByName(bits, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "key long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def trim_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removed bytes and runs of every document, with a digest of what is left."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return remove_repeats(documents(spark, sf_dir)).select(
        F.col("key").alias("doc_id"), "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
