"""Training sequences without padding, none of which crosses documents.

Each document is encoded, ends with an end token and is split into pieces whose lengths
are powers of two: as many of the longest as fit, then one for every binary digit of what
is left.  Every piece is a sequence of its own.  Pieces of equal length form a bucket, and
a batch drawn from one bucket needs no padding.

A document's pieces depend on nothing but the document, so no row is shuffled, and a
task holds the pieces of a few documents at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from hourlake.llm.bpe import SPLIT, byte_alphabet, few_at_a_time

LONGEST = 2048
#: Token that ends every document.
END = 1


def pack(
    docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id", longest: int = LONGEST, end: int = END
) -> DataFrame:
    """One row per piece: ``doc_id``, start, length, ids, doc_tokens, sequence_id.

    ``start`` counts the document's tokens before the piece and ``doc_tokens`` all of them,
    with the end token.  A null or empty text is one piece, the end token.  ``sequence_id``
    numbers the pieces; numbers have gaps, and change when the rows are dealt otherwise.
    ``vocabulary`` is the path of a byte-level BPE file, read once, where the session runs.
    Other columns are ignored; repeated rows are packed once each.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = encoder(shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in few_at_a_time(batch.column(1)):
                ids = [np.append(tokens.encode_to_numpy(t or "", allowed_special="all"), end) for t in texts.to_pylist()]
                sizes = np.array([len(i) for i in ids])
                owner, length = split_lengths(sizes, longest)
                after = np.cumsum(length)
                begin = after - length
                offsets = pa.array(np.append(0, after).astype(np.int32))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(done + owner)),
                        pa.array(begin - (np.cumsum(sizes) - sizes)[owner]),
                        pa.array(length),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))),
                        pa.array(sizes[owner]),
                        pa.array(number + np.arange(len(length))),
                    ],
                    kind.names,
                )
                number, done = number + len(length), done + len(texts)

    kind = StructType().add(doc_id, docs.schema[doc_id].dataType).add("start", LongType()).add("length", LongType())
    kind = kind.add("ids", ArrayType(IntegerType())).add("doc_tokens", LongType()).add("sequence_id", LongType())
    return docs.select(doc_id, text).mapInArrow(split, kind)


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder of a byte-level vocabulary (the text of a ``tokenizer.json`` file) whose ids rise in the order of its merges."""
    spec = json.loads(vocabulary)
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
    merged = [spec["model"]["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def split_lengths(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and length of every piece, the longest first within a document."""
    steps = [longest >> k for k in range(longest.bit_length())]
    counts = np.column_stack([sizes // longest, *[(sizes % longest & step) > 0 for step in steps[1:]]])
    owner = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return owner, np.repeat(np.tile(steps, len(sizes)), counts.ravel())


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write packed sequences as Parquet with one folder per length, to draw whole batches from."""
    packed.write.partitionBy("length").parquet(folder)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian 32-bit integers."""
    data, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([crc32(data[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
