import os
import random

import pytest

WORDS = ["the", "river", "runs", "past", "a", "mill", "and", "stone", "bridge", "where", "old", "boats", "rest", "until",
         "spring", "Straße", "café", "über", "niño", "42"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: plain, null, empty, one word, white space only, very long, exact and
    near copies, and passages that several texts share."""
    rng = random.Random(4)
    passage = sentence(rng, 30)
    plain = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    near = []
    for _ in range(25):
        words = plain[3].split(" ") + passage.split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randrange(9))
        near.append(" ".join(words))
    shared = [sentence(rng, 20) + "\n" + passage + "\n" + sentence(rng, rng.randrange(20)) for _ in range(15)]
    odd = [None, None, "", "", "word", "Word", "two words", "TWO words", " \t\n ", "a b  c\r\nd", "  x y",
           "la " * 300, sentence(rng, 20_000), "x" * 70, "x" * 49, "\n".join(["same line"] * 5), "#$ <b> |x| & %*"]
    found = plain + near + shared + odd + plain[:10] + plain[:5] + [t.replace(" ", "\n ") for t in plain[5:8]]
    rng.shuffle(found)
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators also use."""
    rows = [(i * 3 + 1, t, None if i % 11 == 0 else f"s{i % 4 if i % 3 else 0}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, key string").repartition(5).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
