"""Minimal perfect hashing: n known keys get the numbers 0..n-1, at a few bits a key.

Each level is a bit table with room for twice its keys. Keys that hit a bit alone stay
there, the others go on to the next level. A key's number is the count of set bits before
its own. Other keys get some number too or none, so callers compare a stored fingerprint
or the key itself.
"""

from __future__ import annotations

import struct

import numpy as np

from eventweave.llm.fuse_filter import mix

_MAX_LEVELS = 60


class PerfectHash:
    """Numbers for a set of distinct 64-bit keys."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = np.array([len(bits) for bits in levels], dtype=np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        self.rank = np.cumsum(self.bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, levels = np.asarray(keys, dtype=np.uint64), []
        while len(left):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("keys are not distinct")
            cells = _cells(left, len(levels), 2 * len(left) + 1)
            hits = np.bincount(cells, minlength=2 * len(left) + 1)
            levels.append(hits == 1)
            left = left[hits[cells] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers, -1 for keys that are surely unknown."""
        keys = np.asarray(keys, dtype=np.uint64)
        out, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            cells = _cells(keys[left], level, len(bits))
            found = bits[cells]
            out[left[found]] = self.rank[self.starts[level] + cells[found]]
            left = left[~found]
        return out

    def to_bytes(self) -> bytes:
        sizes = [len(bits) for bits in self.levels]
        return struct.pack(f"<{len(sizes) + 1}Q", len(sizes), *sizes) + np.packbits(self.bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        (count,) = struct.unpack_from("<Q", data)
        sizes = struct.unpack_from(f"<{count}Q", data, 8)
        bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8, offset=8 * (count + 1)), count=sum(sizes)).astype(bool)
        return cls(np.split(bits, np.cumsum(sizes)[:-1]) if count else [])


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys, level + 1) % np.uint64(size)).astype(np.int64)
