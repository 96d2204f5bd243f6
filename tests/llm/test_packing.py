import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from hourlake.llm.packing import ids_crc32, pack, write_buckets

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_are_powers_of_two_and_join_to_the_documents(spark, scratch):
    texts = [None, "", "a", "a b c", "one two three four five six " * 800, "x" * 100_000, " " * 100_000, "a<|endoftext|>b"] + [f"word {i} " * i for i in range(300)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(2, "a", "again")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length string").repartition(3)
    packed = pack(docs, VOCABULARY, longest=256)
    pieces = defaultdict(list)
    for r in packed.select("*", ids_crc32("ids").alias("crc")).collect():
        assert r.length == len(r.ids) <= 256 and r.length & (r.length - 1) == 0
        assert r.crc == crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
    numbers = [r.sequence_id for own in pieces.values() for r in own]
    assert len(set(numbers)) == len(numbers)
    assert [r.length for r in pieces.pop(2)] == [2, 2]  # a repeated row is packed again
    reference = Reference.from_file(VOCABULARY)
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.start)
        ids = [i for r in own for i in r.ids]
        assert ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert len(own) == len(ids) // 256 + bin(len(ids) % 256).count("1")
    write_buckets(packed, f"{scratch}/buckets")
    stored = spark.read.parquet(f"{scratch}/buckets")
    assert stored.where("size(ids) != length").count() == 0 and stored.count() == packed.count()


def test_no_documents_and_wrong_lengths(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        pack(docs, VOCABULARY, longest=100)
