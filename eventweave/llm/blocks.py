"""Ask a question about every hash value of a corpus without shuffling the values as rows.

Documents are dealt into blocks of a few megabytes. A block sends its sorted distinct
values as one compressed binary per range of values, and gets the answers back in the same
order. So a value costs one or two bytes each way, a value that many documents of a block
share is sent once, and each answer finds its document by its place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: Text whose values one answering group handles.
RANGE_BYTES = 8 << 20

_REQUEST = pa.schema([("range", pa.int32()), ("block", pa.int64()), ("values", pa.binary()), ("seen", pa.binary())])


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def in_blocks(docs: DataFrame, key: str, text: str, total_bytes: int) -> DataFrame:
    """(key, text, block), with equal chances for all rows to share a block."""
    blocks = total_bytes // BLOCK_BYTES + 1
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block"))


def squeeze(values: np.ndarray) -> bytes:
    """Compress integers by their byte planes, which are mostly zero for small ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unsqueeze(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def value_ranges(total_bytes: int) -> int:
    return total_bytes // RANGE_BYTES + 1


def kept_bits(total_bytes: int) -> int:
    """Bits of a hash that tell a corpus's values apart, but for one in some hundreds."""
    return min(64, total_bytes.bit_length() + 6)


def range_of(values: np.ndarray, ranges: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def counts_over_blocks(blocks: DataFrame, values_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                       total_bytes: int) -> DataFrame:
    """In how many documents each block's values occur: rows of (block, range, counts).

    ``values_of`` gives a block's sorted distinct hash values and in how many of its
    documents each occurs. ``counts`` are capped at 65535. Two values may be taken for one,
    rarely, so a count may be too high but never too low.
    """
    ranges, drop = value_ranges(total_bytes), np.uint64(64 - kept_bits(total_bytes))

    def ask(table: pa.Table) -> pa.Table:
        values, seen = values_of(table)
        cuts = np.searchsorted(range_of(values, ranges), np.arange(ranges + 1))
        rows = []
        for i in range(ranges):
            if cuts[i] < cuts[i + 1]:
                part = slice(cuts[i], cuts[i + 1])
                rows.append({"range": i, "block": table.column("block")[0].as_py(),
                             "values": squeeze(np.diff(values[part] >> drop, prepend=np.uint64(0))),
                             "seen": squeeze(np.minimum(seen[part], 65535).astype("<u2"))})
        return pa.Table.from_pylist(rows, _REQUEST)

    def answer(table: pa.Table) -> pa.Table:
        short = [np.cumsum(unsqueeze(x, "<u8"), dtype=np.uint64) for x in table.column("values").to_pylist()]
        seen = [unsqueeze(x, "<u2") for x in table.column("seen").to_pylist()]
        lengths = np.cumsum([len(x) for x in short])[:-1]
        _, same = np.unique(np.concatenate(short), return_inverse=True)
        total = np.bincount(same, weights=np.concatenate(seen))[same]
        counts = np.minimum(total, 65535).astype("<u2")
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "counts": pa.array([squeeze(x) for x in np.split(counts, lengths)], pa.binary())})

    asked = blocks.groupBy("block").applyInArrow(ask, "range int, block long, values binary, seen binary")
    return asked.groupBy("range").applyInArrow(answer, "block long, range int, counts binary")


def counts_in_order(answers: pa.Table) -> np.ndarray:
    """A block's answers, in the order of its sorted distinct values."""
    rows = sorted(answers.select(["range", "counts"]).to_pylist(), key=lambda row: row["range"])
    return np.concatenate([np.zeros(0, dtype="<u2"), *(unsqueeze(row["counts"], "<u2") for row in rows)])
