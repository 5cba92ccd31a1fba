"""Encode texts split by split, each distinct split once.

Byte-level tokenizers split a text by a pattern before they merge bytes, so equal splits
have equal token ids wherever they stand. The pattern only asks what kind of character
stands where, so the splits of many texts are found at once, by array operations on the
kinds of their characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

#: How the vocabulary's texts were split before bytes were merged; ``split_texts`` does the same.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Kinds of characters. END stands after each text.
OTHER, LETTER, NUMBER, SPACE, END = range(5)

#: Splits that a worker remembers: up to half of them since it last started afresh, and those
#: from before, so memory stays bounded and frequent splits stay known.
SPLITS = 400_000
#: Characters of texts that are split and encoded together.
TOGETHER = 4_000_000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds, every = np.full(0x110000, OTHER, dtype=np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _split_starts(texts: Sequence[str]) -> np.ndarray:
    """For each character of the joined texts, whether a split starts with it."""
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    chars = _code_points("\0".join([*texts, ""]))
    kinds = _kinds()[chars]
    kinds[ends] = END
    starts = np.append(True, kinds[1:] != kinds[:-1])
    # The last white space before a word is no part of the run before it; a plain space joins the word.
    before_word = (kinds[:-1] == SPACE) & (kinds[1:] < SPACE)
    starts[:-1] |= before_word
    starts[1:] &= ~(before_word & (chars[:-1] == ord(" ")))
    # An apostrophe that starts a split takes the letters of a contraction with it.
    marks = np.flatnonzero(chars == ord("'"))
    marks = marks[starts[marks]]
    one, two = chars[marks + 1], chars[np.minimum(marks + 2, len(chars) - 1)]
    for letters in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = marks[(one == ord(letters[0])) & ((two == ord(letters[-1])) | (len(letters) == 1))]
        starts[found + 1] = False
        starts[found + 1 + len(letters)] = True
    return np.delete(starts, ends)


def split_texts(texts: Sequence[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The splits of all texts in a row, and how many there are up to the end of each text."""
    starts = np.flatnonzero(_split_starts(texts))
    ends = np.searchsorted(starts, np.cumsum([len(text) for text in texts]))
    joined = "".join(texts)
    written = joined.encode()
    if len(written) > len(joined):  # from characters to bytes
        starts = np.flatnonzero(np.frombuffer(written, dtype=np.int8) >= -64)[starts]
    offsets = np.append(starts, len(written)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(written)), ends


def _runs(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Consecutive texts of about ``TOGETHER`` characters; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


class PieceEncoder:
    """Turns texts into token ids (little-endian unsigned 32-bit integers, as bytes).

    ``encode`` gives the ids of each of a list of splits.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[bytes]], remembered: int = SPLITS):
        self.encode, self.remembered = encode, remembered
        self.splits: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text."""
        return [ids for run in _runs(texts) for ids in self._encode_run(run)]

    def _encode_run(self, texts: Sequence[str]) -> Iterator[bytes]:
        splits, ends = split_texts(texts)
        coded = splits.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        known = pa.array(map(self.splits.__getitem__, distinct), pa.large_binary(), size=len(distinct))
        _, offsets, ids = known.take(coded.indices).buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[np.append(0, ends)].tolist()
        ids = memoryview(ids or b"")
        return (bytes(ids[a:b]) for a, b in zip(bounds, bounds[1:]))

    def _learn(self, splits: Sequence[str]) -> None:
        """Have the ids of distinct splits in ``self.splits``."""
        if len(self.splits) > self.remembered // 2:
            self.before, self.splits = self.splits, {}
        missing = []
        for split in splits:
            if split not in self.splits:
                if (ids := self.before.get(split)) is None:
                    missing.append(split)
                else:
                    self.splits[split] = ids
        self.splits.update(zip(missing, self.encode(missing)))
