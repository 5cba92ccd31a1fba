"""Binary fuse filters: static approximate sets of 64-bit keys at about 9 bits a key.

A key is in the set when three cells of the filter combine to its 8-bit fingerprint.
Keys that were put in are always found; other keys are found by mistake once in 256 times.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _cells(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each key: one in each of three neighbouring segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    within = [(hashes >> np.uint64(shift)).astype(np.int64) & (segment - 1) for shift in (0, 20, 40)]
    return np.stack([(first + i) * segment + within[i] for i in range(3)], axis=1)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes, 1) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of keys (uint64, repeats allowed), as bytes."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    seed = 0
    while True:
        hashes = mix(keys, seed)
        cells = _cells(hashes, segment, segments)
        order = _peel(cells, (segments + 2) * segment)
        if order is not None:
            break
        seed += 1
        segments += seed % 4 == 0  # rarely needed: a little more room
    table = np.zeros((segments + 2) * segment, dtype=np.uint8)
    prints = _fingerprints(hashes)
    for peeled, cell in reversed(order):
        a, b, c = cells[peeled].T
        table[cell] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
    return _HEADER.pack(seed, segment, segments) + table.tobytes()


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that have a cell to themselves once the earlier rounds' are gone."""
    n = len(cells)
    degree = np.bincount(cells.ravel(), minlength=size)
    owner = np.bincount(cells.ravel(), weights=np.repeat(np.arange(n), 3), minlength=size).astype(np.int64)
    rounds, left = [], n
    alone = np.flatnonzero(degree == 1)
    while len(alone):
        peeled, where = np.unique(owner[alone], return_index=True)
        rounds.append((peeled, alone[where]))
        left -= len(peeled)
        touched = cells[peeled].ravel()
        np.subtract.at(degree, touched, 1)
        np.subtract.at(owner, touched, np.repeat(peeled, 3))
        touched = np.unique(touched)
        alone = touched[degree[touched] == 1]
    return None if left else rounds


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter's set."""
    seed, segment, segments = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=_HEADER.size)
    hashes = mix(keys.astype(np.uint64), seed)
    a, b, c = _cells(hashes, segment, segments).T
    return _fingerprints(hashes) == (table[a] ^ table[b] ^ table[c])
