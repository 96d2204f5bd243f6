"""Byte-level BPE encoding and decoding with a given vocabulary file.

Text is cut at added tokens and by the byte-level split pattern; the bytes of each
piece are merged by rank.  In long pieces, candidate merges wait in a priority queue over a
doubly linked list of symbols; a queue entry whose symbols have changed since is skipped.
Decoding joins the byte strings of the vocabulary entries.

Words repeat, so each Python worker remembers the ids of the stretches of text it has met
last, between ``REMEMBERED`` and twice as many.  Texts pass through a worker a few at a
time, as Arrow buffers, so its memory depends on neither the batch nor the table.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: About 30 MB in each worker, of which an executor runs several.
REMEMBERED = 100_000
#: Longer pieces are not remembered.
LONG = 64
#: Most bytes of a piece whose pairs are looked through for each merge.
SHORT = 40
#: Texts that are encoded or decoded together.
TOGETHER = 128

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the others, in order, are
    numbered from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one vocabulary (the text of a ``tokenizer.json`` file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        ids = model["vocab"]
        strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in ids.items()}
        self.byte_ids = [ids[c] for c in byte_alphabet()]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        none: dict[int, int] = {}
        self.ranks = [none] * (max(ids.values()) + 1)  # by left id, then right id
        for rank, (left, right) in enumerate(pairs):
            if self.ranks[ids[left]] is none:
                self.ranks[ids[left]] = {}
            self.ranks[ids[left]][ids[right]] = rank
        self.merged = [ids[left + right] for left, right in pairs]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        strings.update({i: s.encode() for s, i in self.added.items()})
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.large_binary())
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.split = regex.compile(SPLIT)
        self.joined_spaces = re.compile(r" (?=\s|$)")
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: str) -> bytes:
        """Ids of one piece, as 32-bit integers: always merge the pair of lowest rank, the leftmost first."""
        symbols = [self.byte_ids[b] for b in piece.encode()]
        return self._merge_short(symbols) if len(symbols) <= SHORT else self._merge_long(symbols)

    def _merge_short(self, symbols: list[int]) -> bytes:
        """Looks through all pairs for each merge, which is faster than a queue for a word."""
        ranks, merged = self.ranks, self.merged
        none = len(merged)
        found = [ranks[left].get(right, none) for left, right in zip(symbols, symbols[1:])]
        while found and (entry := min(found)) < none:
            at = found.index(entry)
            symbols[at : at + 2] = [new := merged[entry]]
            del found[at]
            if at:
                found[at - 1] = ranks[symbols[at - 1]].get(new, none)
            if at < len(found):
                found[at] = ranks[new].get(symbols[at + 1], none)
        return array("i", symbols).tobytes()

    def _merge_long(self, symbols: list[int]) -> bytes:
        """Keeps the pairs in a queue, so the time hardly grows faster than the piece."""
        size = len(symbols)
        before, after = list(range(-1, size)), list(range(1, size + 2))
        symbols.append(-1)  # the end, which merges with nothing
        ranks, merged = self.ranks, self.merged
        queue = [
            (found, at)
            for at, (left, right) in enumerate(zip(symbols, symbols[1:]))
            if (found := ranks[left].get(right)) is not None
        ]
        heapify(queue)
        while queue:
            entry, at = heappop(queue)
            left, gone = symbols[at], after[at]
            if left < 0 or ranks[left].get(symbols[gone]) != entry:
                continue  # stale: one of the two was merged meanwhile
            symbols[at] = new = merged[entry]
            symbols[gone] = -1
            after[at] = right = after[gone]
            before[right] = at
            if (found := ranks[new].get(symbols[right])) is not None:
                heappush(queue, (found, at))
            left = before[at]
            if left >= 0 and (found := ranks[symbols[left]].get(new)) is not None:
                heappush(queue, (found, left))
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def _ids(self, chunk: str) -> bytes:
        """Ids of a stretch of text that the split pattern never joins to its neighbours."""
        ids = self.older.get(chunk)
        if ids is None:
            pieces = self.split.findall(chunk)
            if len(pieces) == 1:
                ids = self.merge(chunk)
            else:
                ids = b"".join([self.chunks.get(piece) or self._ids(piece) for piece in pieces])
        if len(chunk) <= LONG:
            if len(self.chunks) >= REMEMBERED:
                self.older, self.chunks = self.chunks, {}
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(
            np.int32(self.added[part]).tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts) if part
        )

    def _plain(self, text: str) -> bytes:
        # A space before a visible character always begins a new piece.
        if self.joined_spaces.search(text):
            chunks = regex.split(r"(?= \S)", text, flags=regex.V1)
        else:
            first, *others = text.split(" ")
            chunks = [first, *[" " + word for word in others]]
        ids = [self.chunks.get(chunk) or self._ids(chunk) for chunk in chunks if chunk]
        return b"".join(ids)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts one after the other, and where each text begins and the last one ends."""
        ids = [self.encode(t or "") for t in texts.to_pylist()]
        edges = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
        return np.frombuffer(b"".join(ids), np.int32), edges

    def decode_all(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """Texts of the ids between neighbouring ``edges``; bytes that are not UTF-8 become replacement characters."""
        # The strings of all ids lie in one buffer, in order: a text is a stretch of it.
        joined = self.strings.take(pa.array(ids))
        at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][edges]
        size = len(edges) - 1
        found = pa.Array.from_buffers(pa.large_binary(), size, [None, pa.py_buffer(at.tobytes()), joined.buffers()[2]])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in found.to_pylist()], pa.string())

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids."""
        return self.decode_all(np.array(ids, np.int32), np.array([0, len(ids)]))[0].as_py()


@lru_cache(maxsize=4)
def _loaded(vocabulary: str) -> BytePairs:
    """The encoder of a vocabulary, built once in each Python worker."""
    return BytePairs(vocabulary)


def few_at_a_time(values: pa.Array) -> Iterator[pa.Array]:
    """The array in slices of ``TOGETHER`` values; one empty slice for an empty array."""
    for first in range(0, max(len(values), 1), TOGETHER):
        yield values.slice(first, TOGETHER)


def _lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One array of id lists from the parts' ids and edges."""
    ids, edges = zip(*parts)
    sizes = np.concatenate([np.diff(e) for e in edges])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))


class Tokenizer:
    """Column functions that encode and decode with the vocabulary file at ``path``.

    The file (a few MB) is read once, where the session runs, and sent to the workers.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            pairs = _loaded(vocabulary.value)
            return _lists([pairs.encode_all(few) for few in few_at_a_time(texts)])

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            pairs = _loaded(vocabulary.value)
            lengths = (few.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for few in few_at_a_time(ids))
            parts = zip(few_at_a_time(ids), lengths)
            return pa.concat_arrays([
                pairs.decode_all(few.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(n))) for few, n in parts
            ])

        @F.arrow_udf("struct<ids:array<int>,text:string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            pairs = _loaded(vocabulary.value)
            parts = [pairs.encode_all(few) for few in few_at_a_time(texts)]
            back = pa.concat_arrays([pairs.decode_all(*part) for part in parts])
            return pa.StructArray.from_arrays([_lists(parts), back], ["ids", "text"])

        #: Token ids of a text column; a null or empty text has none.
        self.encode = encode
        #: Text of a column of id arrays; null or empty arrays give the empty text.
        self.decode = decode
        #: The ``ids`` of a text column and the ``text`` that they decode to, from one encoding.
        self.round_trip = round_trip
