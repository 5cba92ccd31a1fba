"""Vector codes against plain Python on small vectors made up for the test."""

import hashlib
import random
from math import floor, inf, nan

import numpy as np
import pytest

from eventweave.llm import vector_codes


def plain(rows):
    """Codes, errors and codebooks by measuring every entry."""
    kept = {i: [floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and abs(x) < inf for x in v)}
    n = len(next(iter(kept.values()))) // 4
    parts = {i: [v[p * n:p * n + n] for p in range(4)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            groups = {}
            for v in parts.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for e, found in groups.items():
                book[e] = [sum(xs) // len(found) for xs in zip(*found)]
    best = {i: [nearest(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in v), sum(d for d, _ in v)) for i, v in best.items()}, digest


@pytest.mark.parametrize("spread", [0.02, 1.0, 3000.0])
def test_codes_equal_a_search_of_all_entries(spark, spread):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(700, 0, -1)]
    rows += [(i, [0.0] * 12) for i in range(-40, 0)] + [(800, None), (801, [nan] * 12), (802, [1.0] * 11 + [None]),
                                                         (803, [inf] + [0.0] * 11)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string")
    values = vector_codes.as_integers(frame).cache()
    books = vector_codes.learn_codebooks(values)
    codes, digest = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode(values, books).collect()} == codes
    assert vector_codes.digest(books) == digest
    code, error = codes[5]
    original = np.floor(np.array(dict(rows)[5]) * 1024)
    assert ((vector_codes.decode(code, books) * 1024 - original) ** 2).sum() == error


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label int"
    few = spark.createDataFrame([(1, [0.5, 1.0, 2.0, 3.0], 1), (1, [0.5, 1.0, 2.0, 3.0], None), (None, [1e30, -1e30, 0.0, 0.0], 1),
                                 (4, [], 1), (5, [1.0], 1)], schema)
    values = vector_codes.as_integers(few, keep=("label",))
    coded = vector_codes.encode(values, vector_codes.learn_codebooks(values)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in coded) == [(0, 0), (1, 0), (1, 0)]
    none = vector_codes.as_integers(few.limit(0))
    assert vector_codes.learn_codebooks(none) == []
    assert vector_codes.encode(none, []).count() == 0
