"""Hash all words of many texts at once.

Texts are joined into one byte buffer. A running sum of per-byte random numbers times
powers of an odd constant gives every word's polynomial hash (modulo 2^64) from the sums
at its two ends, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from eventweave.llm.fuse_filter import mix

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: The ASCII white space characters.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Texts are worked on in slices of about this many bytes, which stay in the processor's cache.
SLICE_BYTES = 1 << 17


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; few for slices, since every worker keeps them."""
    return _powers(1 << max(SLICE_BYTES.bit_length(), int(size).bit_length()))


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes in all, or of one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[bytes], separators: np.ndarray = SPACE,
                head: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words, A-Z taken as a-z: their hashes, the hashes of their first ``head``
    bytes (of the whole word if None), and the number of words of each text."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    word = np.concatenate([[False], ~separators[raw]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[raw]] * power[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    heads = hashes if head is None else mix((sums[np.minimum(ends, starts + head)] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, heads, np.diff(np.searchsorted(starts, text_ends), prepend=0)
