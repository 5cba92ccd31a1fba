"""Word hashes, filters, perfect hashes and merges against plain Python."""

import random
import re

import numpy as np
import pytest

from eventweave.llm import fuse_filter
from eventweave.llm.hashing import word_hashes
from eventweave.llm.lcp_merge import front_code, merge
from eventweave.llm.perfect_hash import PerfectHash
from eventweave.llm.sharding import permute


def test_word_hashes_tell_words_apart(texts):
    data = [(t or "").encode() for t in texts]
    hashes, heads, counts = word_hashes(data, head=3)
    words = [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in data]
    assert counts.tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert len(set(heads.tolist())) == len({w[:3] for w in flat})


@pytest.mark.parametrize("n", [0, 1, 2, 9, 1000, 40_000])
def test_filter_finds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 2**63, n, dtype=np.uint64)
    data = fuse_filter.build(keys)
    assert fuse_filter.contains(data, keys).all()
    assert fuse_filter.contains(data, rng.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.01


@pytest.mark.parametrize("n", [0, 1, 2, 9, 5000])
def test_perfect_hash_numbers_its_keys(n):
    keys = np.random.default_rng(n).permutation(10 * n + 1)[:n].astype(np.uint64)
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(index.numbers(keys).tolist()) == list(range(n))


def test_perfect_hash_refuses_equal_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], dtype=np.uint64))


@pytest.mark.parametrize("total", [1, 2, 3, 40, 1000, 4097])
def test_permutation_is_one(total):
    out = permute(np.arange(total), total, seed=3)
    assert sorted(out.tolist()) == list(range(total))
    assert total < 40 or out.tolist() != sorted(out.tolist())


@pytest.mark.parametrize("k", [0, 1, 2, 3, 8, 21])
def test_merge_keeps_order_and_knows_shared_prefixes(k):
    rng = random.Random(k)
    runs = [sorted(bytes(rng.choice(b"ab\0") for _ in range(6)) for _ in range(rng.randrange(1, 40))) for _ in range(k)]
    coded = [front_code(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 6)) for run in runs]
    out = list(merge([(shared.tolist(), rest) for shared, rest in coded], 6))
    assert [text for _, _, text in out] == sorted(text for run in runs for text in run)
    for (_, _, before), (_, common, text) in zip(out, out[1:]):
        assert before[:common] == text[:common] and (common == 6 or before[common] != text[common])
