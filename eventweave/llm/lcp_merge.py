"""Merge sorted runs of byte strings without comparing a known common prefix twice.

Runs travel front-coded: each string as the length of the prefix it shares with the one
before, and the rest. The merge is a loser tree whose players carry the length of the
prefix they share with the last winner. Of two players the one that shares more is the
smaller, so most matches compare two numbers, and the others read on from where the
shared prefix ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def front_code(records: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths and remaining bytes of sorted rows of bytes, all one width."""
    n, width = records.shape
    shared = np.zeros(n, dtype=np.uint8)
    same = records[1:] == records[:-1]
    shared[1:] = np.where(same.all(axis=1), width, same.argmin(axis=1))
    return shared, records[np.arange(width) >= shared[:, None]].tobytes()


def _run(shared: Sequence[int], rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    text, at = b"", 0
    for prefix in shared:
        end = at + width - prefix
        text, at = text[:prefix] + rest[at:end], end
        yield prefix, text


def merge(runs: Sequence[tuple[Sequence[int], bytes]], width: int) -> Iterator[tuple[int, int, bytes]]:
    """All strings of front-coded runs in order: (run, prefix shared with the last, string)."""
    k = len(runs)
    nexts = [_run(shared, rest, width).__next__ for shared, rest in runs]
    common, texts = [0] * k, [b""] * k
    done = [False] * k

    def advance(run: int) -> None:
        try:
            common[run], texts[run] = nexts[run]()
        except StopIteration:
            common[run], done[run] = -1, True  # shares less than any other, so it always loses

    def loses(a: int, b: int) -> bool:
        """Whether run a's string comes after run b's; the loser notes what it shares with the winner."""
        if common[a] != common[b]:
            return common[a] < common[b]
        if done[a]:
            return True
        x, y, i = texts[a], texts[b], common[a]
        if x == y:
            common[a] = width
            return True
        while x[i] == y[i]:
            i += 1
        later = x[i] > y[i]
        common[a if later else b] = i
        return later

    tree = [-1] * max(k, 1)
    for run in range(k):
        advance(run)
        winner, node = run, (run + k) // 2
        while node and tree[node] >= 0:
            if loses(winner, tree[node]):
                winner, tree[node] = tree[node], winner
            node //= 2
        tree[node] = winner
    winner = tree[0] if k else -1
    while winner >= 0 and not done[winner]:
        yield winner, common[winner], texts[winner]
        advance(winner)
        node = (winner + k) // 2
        while node:
            if loses(winner, tree[node]):
                winner, tree[node] = tree[node], winner
            node //= 2
