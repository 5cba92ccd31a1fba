"""BPE and the token store against the public libraries, with round trips."""

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from eventweave.llm import byte_bpe, pieces, token_store
from eventweave.llm.pieces import SPLIT


def test_encode_like_the_library_and_decode(docs, tokenizer_dir):
    bpe = byte_bpe.vocabulary(byte_bpe.ranks_path(tokenizer_dir))
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_white_space_and_scripts(tokenizer_dir):
    bpe = byte_bpe.vocabulary(byte_bpe.ranks_path(tokenizer_dir))
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(1)
    letters = " \n\t    \x85.,!'s'll abAB19éßñ日本語👍🏽́\r\v"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)] + ["a" * 3000, " " * 900]
    for text, ids in zip(texts, bpe.encoder.ids(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode_ordinary(text)


def test_splits_of_many_texts_at_once():
    rng = random.Random(2)
    letters = " \n\t    \x85.,!'s'll'redvmt abAB19éßñ日本語👍🏽́\r\v\0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(5000)] + ["", "'", "a'r", "'l", ""]
    splits, ends = pieces.split_texts(texts)
    bounds = [0, *ends.tolist()]
    assert [splits[a:b].to_pylist() for a, b in zip(bounds, bounds[1:])] == [SPLIT.findall(text) for text in texts]


def test_splits_that_return_are_encoded_once(monkeypatch):
    monkeypatch.setattr(pieces, "TOGETHER", 100)
    asked = []

    def encode(splits):
        asked.extend(splits)
        return [split.encode() for split in splits]

    texts = [f"A  text{i:03} with, rare{i:03}\n words\t{i}" for i in range(300)] + ["", "long " * 90, " "]
    assert pieces.PieceEncoder(encode, remembered=200).ids(texts) == [text.encode() for text in texts]
    assert asked.count(" with") == asked.count(" words") == asked.count(",") == 1


def test_store_reads_back_what_the_tokenizer_gives(spark, docs, tokenizer_dir, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_tokens(docs, path)
    store = spark.read.schema(token_store.SHARD_SCHEMA).parquet(path)
    found = {r.key: r for r in token_store.read_entries(store).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, token_store.TOKENIZER_FILE))
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_store.END_ID], dtype="<u4")
        entry = found[row.doc_id]
        assert (entry.start, entry.n_tokens, entry.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_keyed_access():
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (1, 5, 2, 9)]
    shard = token_store.Shard(token_store.pack(0, [3, 8, 8, 2**40], ids))
    assert shard.read(2**40).tolist() == list(range(9)) and shard.read(8).tolist() == list(range(5))
    misses = 0
    for key in range(100, 400):
        try:
            shard.read(key)
        except KeyError:
            misses += 1
    assert misses == 300


def test_no_rows_and_repeated_keys(spark, docs, empty, tmp_path):
    for name, rows in (("none", empty), ("twice", docs.unionByName(docs)), ("null", docs.selectExpr("null as doc_id", "text"))):
        token_store.write_tokens(rows, str(tmp_path / name))
        store = spark.read.schema(token_store.SHARD_SCHEMA).parquet(str(tmp_path / name))
        assert token_store.read_entries(store).count() == rows.count()
    assert byte_bpe.decode(byte_bpe.encode(empty)).count() == 0
