import os
import random
import sys

import pytest
from tokenizers import Tokenizer as Reference

from hourlake.llm.bpe import BytePairs, Tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SAMPLES = [
    "", " ", "  ", "a  b", "a   b ", "\n\n x\t\ty \n", "I'll don't they've 'S", "x<|endoftext|>y <|endoftext|>", "<|endoftext|",
    "é ü 漢字 🙂👍🏽  x   y \x85z", "a\x1cb \x1f c", "12345 6.7e8", "aaaaaaaaaaaaaaaaaaaaaaaa" * 20, "\x00\x01", " \n a",
]


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def pairs():
    with open(VOCABULARY, encoding="utf-8") as file:
        return BytePairs(file.read())


def ids(pairs, text):
    return memoryview(pairs.encode(text)).cast("i").tolist()


def test_same_ids_and_texts_as_the_library(pairs, reference):
    rng = random.Random(3)
    alphabet = list("abc ETHe  \n\t'.,!?12é漢🙂  \x1c\x85") + ["<|endoftext|>", "'s", " the", "tion"]
    texts = SAMPLES + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(5000)]
    for text in texts:
        want = reference.encode(text, add_special_tokens=False).ids
        assert ids(pairs, text) == want, repr(text)
        assert pairs.decode(want) == reference.decode(want, skip_special_tokens=False)
        assert pairs.decode(want[1:]) == reference.decode(want[1:], skip_special_tokens=False)


def test_columns_round_trip(spark):
    tokens = Tokenizer(spark, VOCABULARY)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *SAMPLES, "word " * 200_000])], "i int, text string")
    coded = docs.withColumn("ids", tokens.encode("text")).withColumn("back", tokens.decode("ids"))
    assert coded.where("back != coalesce(text, '')").count() == 0
    assert coded.where("size(ids) = 0").count() == 2
    assert docs.limit(0).select(tokens.encode("text")).count() == 0


def test_many_different_words_take_little_memory():
    """An executor runs several workers, and each of them remembers words of its own."""
    with open(VOCABULARY, encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    for first in range(0, 210_000, 1000):
        pairs.encode(" ".join(map(str, range(10**9 + first, 10**9 + first + 1000))))
    kept = (pairs.chunks, pairs.older)
    size = sum(map(sys.getsizeof, kept)) + sum(sys.getsizeof(x) for some in kept for entry in some.items() for x in entry)
    assert size < 25_000_000
