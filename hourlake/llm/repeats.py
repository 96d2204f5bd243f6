"""Removal of word passages that occur more than once in a corpus.

A passage is a window of ``length`` consecutive words of one text.  Every word
of a window whose words also start anywhere else, in the same text too, is
removed; windows are judged on the input, not on what is left of it.

Seed and extend:

1. Each text is winnowed: every window elects the smallest hash among its
   ``seed``-word sequences, so equal windows elect equal *anchors*.  The windows
   that share one anchor occurrence form its *reach*.
2. Texts meet on their anchors.  An anchor seen once has no repeated window.
3. Anchors are extended to both sides over their whole reach.  Where all
   occurrences agree on it, all of it is repeated.  Where some differ, their
   windows are counted one by one.  Nothing is compared pair by pair, so a
   passage shared by very many texts costs as much as its occurrences.
4. Touching repeated windows are joined into maximal repeats.

Equal texts are read once and count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import free_name, grouped, materialize, text_key
from hourlake.llm.words import Words, blocks, byte_codes, lists

LENGTH = 35
SEED = 16


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    Added columns: ``copies`` (rows with this text), ``n_words`` and ``n_removed`` (long), and ``repeats``, the maximal
    repeats as an array of (first word, word after the last).  An input column of
    such a name is replaced.  Kept words are unchanged and joined by one space.
    A null text stays null with no words; a text without a repeat keeps its words,
    joined likewise.  Repeated rows are each other's copies and lose all words if
    they have ``length`` or more.
    """
    if not 0 < seed <= length:
        raise ValueError("seed must be between 1 and length")
    key = free_name(docs, "text_key")
    cut = repeated_passages(docs.select(F.col(text).alias("text")), length, seed)
    cut = cut.select(F.col("text_key").alias(key), F.struct("copies", "n_words", "n_removed", "repeats", "kept").alias(key + "_cut"))
    found, had = F.col(key + "_cut"), F.col(key + "_had")
    # Only the remaining text travels to the rows, not the old one.
    narrow = docs.select(
        *[F.col(c) for c in docs.columns if c.lower() != text.lower()],
        text_key(F.col(text)).alias(key), F.col(text).isNotNull().alias(key + "_had"),
    )
    new = {"copies": found["copies"], "n_words": found["n_words"], "n_removed": found["n_removed"], "repeats": found["repeats"]}
    old = [F.when(had, found["kept"]).alias(c) if c.lower() == text.lower() else F.col(c) for c in docs.columns if c.lower() not in new]
    return narrow.join(cut, key, "left").select(*old, *[value.alias(name) for name, value in new.items()])


def repeated_passages(texts: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """One row per different text: text_key, copies, n_words, n_removed, repeats, kept (the remaining text)."""
    reach, windows, cut = _functions(length, seed)
    keyed = texts.select(text_key(F.col("text")).alias("text_key"), "text")
    anchors = keyed.select("text_key", F.explode(reach("text")).alias("a")).select("text_key", "a.*")
    # Written first, so that Spark can split the join at an anchor that very many texts share.
    shared = materialize(
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("seen"), (F.min("reach") != F.max("reach")).alias("differ"))
        .where("seen > 1")
        .select("anchor", "differ")
    )
    # Small next to the texts, and read by several branches below.
    seeds = materialize(
        anchors.select("text_key", "anchor")
        .join(shared, "anchor")
        .groupBy("text_key")
        .agg(
            F.collect_set(F.when(~F.col("differ"), F.col("anchor"))).alias("whole"),
            F.collect_set(F.when(F.col("differ"), F.col("anchor"))).alias("partly"),
        )
    )
    # All branches ask for the same columns of this table, so that Spark shuffles the texts once.
    once = keyed.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    unsure = (
        once.join(seeds.where(F.size("partly") > 0).select("text_key", "partly"), "text_key")
        .select("text_key", F.explode(windows("text", "partly", "copies")).alias("w"))
        .select("text_key", "w.*")
    )
    again = grouped(unsure, ["anchor", "words"], F.sum("copies").alias("seen")).where("seen > 1").drop("seen")
    starts = unsure.join(again, ["anchor", "words"]).groupBy("text_key").agg(F.collect_list("start").alias("starts"))
    return (
        once.join(seeds.select("text_key", "whole"), "text_key", "left")
        .join(starts, "text_key", "left")
        .select("text_key", "copies", cut("text", "whole", "starts").alias("c"))
        .select("text_key", "copies", "c.*")
    )


def _elect(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (their first words), and the hash and place of the anchor each elects.

    Of equal smallest hashes the rightmost wins, so that periodic text elects an
    anchor in each period.
    """
    low, _ = words.grams(seed)
    at = np.arange(len(low))
    wide, reach = 1, length - seed + 1
    while wide < reach:
        step = min(wide, reach - wide)
        right = low[step:] <= low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        wide += step
    size = max(len(words.hashes) - length + 1, 0)
    start = np.flatnonzero(words.text[:size] == words.text[length - 1 :][:size])
    return start, low[start], at[start]


def _functions(length: int, seed: int) -> tuple:
    """The three per-text steps as column functions over Arrow batches."""
    codes = byte_codes()

    @F.arrow_udf("array<struct<anchor:bigint,reach:bigint>>")
    def reach(texts: pa.Array) -> pa.Array:
        parts = []
        for words in blocks(texts, codes):
            start, anchor, at = _elect(words, length, seed)
            new = np.ones(len(start), bool)
            new[1:] = (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start))[: len(first)] - 1
            whole = words.spans(start[first], start[last] + length)
            rows = pa.StructArray.from_arrays(
                [pa.array(anchor[first].view(np.int64)), pa.array(whole.view(np.int64))], ["anchor", "reach"]
            )
            parts.append(lists(rows, words.text[start[first]], words.texts))
        return pa.concat_arrays(parts)

    @F.arrow_udf("array<struct<start:int,anchor:bigint,words:bigint,copies:bigint>>")
    def windows(texts: pa.Array, partly: pa.Array, copies: pa.Array) -> pa.Array:
        parts, done = [], 0
        times = copies.to_numpy(zero_copy_only=False)
        for words in blocks(texts, codes):
            start, anchor, _ = _elect(words, length, seed)
            chosen = _within(anchor.view(np.int64), words.text[start], partly.slice(done, words.texts))
            start, anchor = start[chosen], anchor[chosen]
            text = words.text[start]
            rows = pa.StructArray.from_arrays(
                [
                    pa.array((start - _first_words(words)[text]).astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(words.spans(start, start + length).view(np.int64)),
                    pa.array(times[done + text]),
                ],
                ["start", "anchor", "words", "copies"],
            )
            parts.append(lists(rows, text, words.texts))
            done += words.texts
        return pa.concat_arrays(parts)

    kind = "struct<n_words:bigint,n_removed:bigint,repeats:array<struct<first:int,after:int>>,kept:string>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, whole: pa.Array, starts: pa.Array) -> pa.Array:
        rows, done = [], 0
        for words in blocks(texts, codes):
            start, anchor, _ = _elect(words, length, seed)
            hit = start[_within(anchor.view(np.int64), words.text[start], whole.slice(done, words.texts))]
            begin = _first_words(words)
            single = starts.slice(done, words.texts)
            text, value = _flat(single)
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, hit, 1)
            np.add.at(depth, hit + length, -1)
            np.add.at(depth, begin[text] + value, 1)
            np.add.at(depth, begin[text] + value + length, -1)
            gone = np.cumsum(depth[:-1]) > 0
            data = words.data.tobytes()
            for i in range(words.texts):
                own = slice(begin[i], begin[i + 1])
                rows.append(_row(data, words.start[own], words.end[own], gone[own]))
            done += words.texts
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_removed", pa.int64()),
            ("repeats", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))), ("kept", pa.string()),
        ]))

    return reach, windows, cut


def _row(data: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> dict:
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept = [data[a:b] for a, b in zip(start[~gone].tolist(), end[~gone].tolist())]
    return {
        "n_words": len(gone),
        "n_removed": int(gone.sum()),
        "repeats": [{"first": a, "after": b} for a, b in edges.reshape(-1, 2).tolist()],
        "kept": b" ".join(kept).decode("utf-8", "replace"),
    }


def _first_words(words: Words) -> np.ndarray:
    """Number of the first word of each text in the block, and the count of all words."""
    return np.searchsorted(words.text, np.arange(words.texts + 1))


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and value of every entry of a list column; null lists are empty."""
    lengths = values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(values)), lengths), values.flatten().to_numpy(zero_copy_only=False)


def _within(value: np.ndarray, text: np.ndarray, allowed: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text."""
    owner, members = _flat(allowed)
    if not len(members):
        return np.zeros(len(value), bool)
    kind = np.dtype([("text", np.int64), ("value", np.int64)])
    have = np.empty(len(members), kind)
    have["text"], have["value"] = owner, members
    seek = np.empty(len(value), kind)
    seek["text"], seek["value"] = text, value
    return np.isin(seek, have)


def kept_digest(text: Column) -> Column:
    """SHA-256 of the remaining text in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)
