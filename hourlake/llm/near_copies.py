"""Near-duplicate texts: weighted minhash over TF-IDF shingles, then exact similarity.

A text is its set of ``SHINGLE`` consecutive words, folded to lower ASCII case.  A
shingle weighs its count in the text times 1 + ln(documents / document frequency),
with frequencies counted over all documents.

Counting takes the shingles, packed in arrays, to where all documents with the same one
meet, and the frequencies back to the texts.  Only shingles of several documents
return: the others are in no other text, so their weight is all that matters of them.
A shingle common in a block of texts travels as one entry with its number of texts, so
a shingle of every document is counted from a few entries a block.

Improved consistent weighted sampling draws ``BANDS * ROWS`` shingles from each text
so that two texts draw the same one with a probability equal to their weighted
Jaccard similarity.  Texts that agree on a whole band are compared exactly.

Within a band's bucket all texts are first compared with the most central one, which
shares the most bands with others, so a large group of near copies is never expanded into
all its pairs.  Texts of buckets that still hold different classes afterwards meet on
their rarest shingles, which loses no pair that is alike.

Copies make their own shingles frequent, and must not look less alike for it.  Where ``n``
of the ``f`` documents with a shingle lie in one bucket, two of the ``f`` drawn at random are
both from it with a chance of (n / f)**2, so they are worth (f / n)**2 different documents at
most.  Texts compared within a bucket are weighed with that frequency.  A passage that
occurs in many other texts stays as light as it was.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hourlake.llm.frames import free_name, grouped, materialize, text_key
from hourlake.llm.graph import components
from hourlake.llm.words import Words, blocks, byte_codes, lists, mix

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 10
ROWS = 3
#: Groups of shingles whose weights limit what two texts can have in common.
GROUPS = 32
#: Allowance for rounding when weights are compared.
SLACK = 1e-6
#: Bytes of text whose shingles are packed together.
PACKED_BYTES = 3 << 20
#: Bytes of text for each part that shingles are counted in.
COUNTED_BYTES = 8 << 20
#: Parts at least.  With 256 of them, a part's number stands for 8 of the 64 bits of a shingle's hash.
LEAST_PARTS = 256
#: Texts are numbered with 16 bits within the block that their frequencies return to.
BLOCK_TEXTS = (1 << 16) - 1
#: In place of a text's number: the entry stands for all texts of its block with the shingle, and its count is theirs.
SEVERAL = BLOCK_TEXTS
#: Texts of a block that share a shingle before they are counted as one entry.
FOLDED_TEXTS = 8


def near_copy_classes(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per different text: text_key, first_id, class_id, class_key.

    ``first_id`` is the smallest id among the rows with this text and ``class_id``
    the smallest in its class; ``class_key`` is the text it belongs to.  Two texts
    are in one class if a chain of texts, each at least ``similarity`` alike, leads
    from one to the other.  Texts of fewer than five words count as one shingle; empty and null texts
    are one text without shingles, alike only to itself.  Null ids sort last.
    """
    keyed = docs.select(text_key(F.col(text)).alias("text_key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts = materialize(keyed.groupBy("text_key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    total = texts.agg(F.sum("copies")).first()[0] or 0
    bags = materialize(weighted_shingles(keyed, similarity).dropDuplicates(["text_key"]))
    members = bags.select("text_key", F.explode("bands").alias("band")).join(texts.select("text_key", "copies"), "text_key")
    shared = grouped(members, ["band"], F.count("*").alias("n"), F.sum("copies").alias("documents")).where("n > 1")
    members = members.drop("copies")
    members = materialize(members.join(shared, "band"))
    shares = members.groupBy("text_key").agg(F.sum("n").alias("shares"))
    members = materialize(
        members.join(shares, "text_key")
        .select("band", "text_key", "documents", F.struct("shares", "text_key").alias("place"))
    )

    def links(pairs: DataFrame) -> DataFrame:
        bag = ("shingles", "weights", "counts", "whole")
        left, right = (bags.select(F.col("text_key").alias(x), *[F.col(c).alias(c + x) for c in bag]) for x in "ab")
        both = pairs.join(left, "a").join(right, "b")
        alike = _alike(*[c + x for x in "ab" for c in bag], F.lit(1 + math.log(max(total, 1))), "documents")
        return both.where(alike >= similarity).select("a", "b")

    # Written first, so that Spark can split the join at a band with very many texts.
    leaders = materialize(members.groupBy("band").agg(F.max("place").alias("leader")))
    central = members.join(leaders, "band").where(F.col("place") != F.col("leader"))
    met = central.groupBy(F.col("text_key").alias("a"), F.col("leader.text_key").alias("b")).agg(F.max("documents").alias("documents"))
    found = components(links(met))
    members = _still_apart(members, found.toDF("text_key", "component"))
    rest = materialize(members.select("text_key", "component").dropDuplicates(["text_key"]))
    parts = materialize(
        _rare_parts(bags.join(rest.select("text_key"), "text_key"), similarity)
        .join(rest, "text_key")
        .join(bags.select("text_key", "groups"), "text_key")
    )
    # Two texts have at most that in common which is left from the first shingle they share,
    # and in each group of shingles at most the lesser weight.
    common = (F.col("one.whole") + F.col("other.whole")) * (similarity / (1 + similarity) * (1 - SLACK))
    one, other = parts.where("fewer").alias("one"), parts.alias("other")
    across = one.join(other, "shingle").where(
        (F.col("one.component") != F.col("other.component"))
        & (F.col("one.whole") <= F.col("other.whole"))
        & (F.least("one.left", "other.left") >= common)
        & (_most_in_common(F.col("one.groups"), F.col("other.groups")) >= common)
    )
    a, b = F.col("one.text_key"), F.col("other.text_key")
    pairs = across.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct().withColumn("documents", F.lit(1))
    classes = components(found.toDF("a", "b").union(links(pairs)))  # each text is linked to its class so far
    joined = texts.join(classes.toDF("text_key", "component"), "text_key", "left").select(
        "text_key", "first_id", F.coalesce("component", "text_key").alias("component")
    )
    first = F.struct(F.col("first_id").isNull().alias("none"), "first_id", "text_key")
    heads = joined.groupBy("component").agg(F.min(first).alias("head"))
    return joined.join(heads, "component").select(
        "text_key", "first_id", F.col("head.first_id").alias("class_id"), F.col("head.text_key").alias("class_key")
    )


def _most_in_common(one: Column, other: Column) -> Column:
    """An upper bound of the weight that two texts share, from their weights by group of shingles."""
    return sum((F.least(one[at], other[at]).cast("double") for at in range(GROUPS)), F.lit(0.0))


def _rare_parts(bags: DataFrame, similarity: float) -> DataFrame:
    """Each text's rarest shingles, of which two texts that are alike share at least one.

    Shingles are ordered by the number of ``bags`` they occur in.  Two texts at the wanted
    similarity have so much weight in common that it can't all lie behind the first part of
    either one's order.  The lighter text of a pair needs fewer shingles: those marked ``fewer``.
    So texts that share nothing but a common passage don't meet, however many they are.
    """
    found = bags.select("text_key", "whole", F.explode(F.arrays_zip("shingles", "weights")).alias("one")).select(
        "text_key", "whole", F.col("one.shingles").alias("shingle"), F.col("one.weights").alias("weight")
    )
    frequency = grouped(found, ["shingle"], F.count("*").alias("texts"))
    # Summed from the most frequent one on, so that each sum continues the last.
    order = Window.partitionBy("text_key").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    placed = found.join(frequency, "shingle").withColumn("left", F.sum("weight").over(order) + F.col("whole") * SLACK)
    before = 1 - F.col("left") / F.col("whole")
    return placed.where((before <= 1 - similarity) & (F.col("texts") > 1)).select(
        "text_key", "shingle", "whole", "left", (before <= (1 - similarity) / (1 + similarity)).alias("fewer")
    )


def _still_apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one class, with their ``component``."""
    spread = members.join(classes, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    apart = spread.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return spread.join(apart.select("band"), "band", "left_semi")


def keep_one_per_class(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the row with the smallest id stays.

    Columns are unchanged.  Of rows that repeat the same id and text one stays.
    """
    key, first = free_name(docs, "text_key"), free_name(docs, "first_id")
    heads = (
        near_copy_classes(docs, text, doc_id, similarity)
        .where("text_key = class_key")
        .select(F.col("text_key").alias(key), F.col("first_id").alias(first))
    )
    kept = docs.withColumn(key, text_key(F.col(text))).join(heads, key)
    return kept.where(F.col(doc_id).eqNullSafe(F.col(first))).dropDuplicates([key]).drop(key, first)


PACKED = "to bigint, block bigint, shingles binary, texts binary, counts binary, documents binary"


def weighted_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The weighted shingles of each text that may have near copies, its ``bands`` and its ``groups``.

    ``shingles`` are those of several documents, in order, and ``whole`` is the weight of all;
    ``groups`` has the weight of ``shingles`` in each of ``GROUPS`` groups by hash.
    Texts with too few of their shingles among ``shingles`` to be alike to any other are left out.
    A text that several rows hold is returned for each.
    """
    total, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = max(LEAST_PARTS, (size or 0) // COUNTED_BYTES + 1)
    packed = texts.select("text_key", "text").mapInArrow(_pack(parts), PACKED)
    counted = packed.groupBy("to").applyInArrow(_count_documents, PACKED)
    return counted.groupBy("block").applyInArrow(
        _weigh(total, similarity, parts),
        "text_key binary, shingles array<bigint>, weights array<float>, counts array<int>, whole double, bands array<bigint>, groups array<float>",
    )


def _pack(parts: int):
    """Batch function: the shingles of a block of texts, dealt over ``parts`` by their hash.

    Rows with a negative ``to`` stay with the block: one holds the keys of the texts and their numbers
    of shingles, and one the occurrences of shingles that are common in the block.
    """

    def pack(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            slices = (batch.slice(first, BLOCK_TEXTS) for first in range(0, batch.num_rows, BLOCK_TEXTS))
            for keys, shingles, text, count in chain.from_iterable(_counted_blocks(*x.columns) for x in slices):
                sizes = np.bincount(text, count, minlength=len(keys)).astype(np.uint32)
                yield _rows([-1 - block], [block], [0, len(keys)], np.frombuffer(b"".join(keys.to_pylist()), "V16"), counts=sizes)
                different, at, texts_with = np.unique(shingles, return_inverse=True, return_counts=True)
                common = texts_with >= FOLDED_TEXTS
                if common.any():
                    stay = common[at]
                    yield _rows([-1 - block], [block], [0, stay.sum()], shingles[stay], text[stay], count[stay])
                    shingles = np.append(shingles[~stay], different[common])
                    text = np.append(text[~stay], np.full(common.sum(), SEVERAL, np.uint16))
                    count = np.append(count[~stay], texts_with[common].astype(np.uint32))
                to, rest = _dealt(shingles.view(np.uint64), parts)
                order = np.argsort(to, kind="stable")
                used, edges = np.unique(to[order], return_index=True)
                edges = np.append(edges, len(to))
                yield _short_rows(used, np.full(len(used), block), edges, rest[order], text[order], count[order])
                block += 1

    return pack


def _counted_blocks(keys: pa.Array, texts: pa.Array):
    """Blocks of whole texts, of about ``PACKED_BYTES`` at most: their keys, and the shingles with text number and count."""
    found, begin, done, size = [], 0, 0, 0
    for words in blocks(texts, CODES):
        if found and size + len(words.data) > PACKED_BYTES:
            yield keys.slice(begin, done), *(np.concatenate(x) for x in zip(*found))
            found, begin, done, size = [], begin + done, 0, 0
        shingles, text, count = _shingles(words)
        found.append((shingles, (text + done).astype(np.uint16), count.astype(np.uint32)))
        done, size = done + words.texts, size + len(words.data)
    if found:
        yield keys.slice(begin, done), *(np.concatenate(x) for x in zip(*found))


def _rows(to, block, edges, shingles, texts=None, counts=None, documents=None) -> pa.RecordBatch:
    """Rows of ``PACKED``; each holds the values between two ``edges``."""

    def cut(values):
        if values is None:
            return pa.array([b""] * len(to), pa.binary())
        offsets = (np.asarray(edges) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(to), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])

    columns = [pa.array(np.asarray(x, np.int64)) for x in (to, block)] + [cut(x) for x in (shingles, texts, counts, documents)]
    return pa.record_batch(columns, ["to", "block", "shingles", "texts", "counts", "documents"])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each hash belongs to, and what remains of the hash: 7 bytes."""
    high, low = hashes >> np.uint64(20), hashes & np.uint64((1 << 20) - 1)
    return high % np.uint64(parts), high // np.uint64(parts) << np.uint64(20) | low


def _whole_hashes(to: np.ndarray, rest: np.ndarray, parts: int) -> np.ndarray:
    """The hashes that ``_dealt`` took apart."""
    high, low = rest >> np.uint64(20), rest & np.uint64((1 << 20) - 1)
    return high * np.uint64(parts) + to.astype(np.uint64) << np.uint64(20) | low


#: Bytes of each value in the rows that are dealt over the parts.
SHORT = {"shingles": 7, "texts": 2, "counts": 4, "documents": 8}


def _short_rows(to, block, edges, shingles, texts, counts, documents=None) -> pa.RecordBatch:
    """``_rows`` in a form that takes few bytes once Spark has compressed it.

    Texts are numbered from the one before, and the first bytes of a row's values precede all second ones.
    """
    sizes = np.diff(edges)
    steps = np.diff(texts, prepend=texts[:1])
    steps[edges[:-1][sizes > 0]] = texts[edges[:-1][sizes > 0]]
    values = {"shingles": shingles, "texts": steps, "counts": counts, "documents": documents}
    places = _places(sizes)
    return _rows(to, block, edges, *[None if v is None else _by_byte(v, SHORT[name], *places) for name, v in values.items()])


def _read_short(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Numbers of values by row, and the values of ``_short_rows``: shingles, texts, counts, and documents if there are any."""
    sizes = np.asarray(pc.binary_length(table["texts"]), np.int64) // SHORT["texts"]
    first, size = _places(sizes)
    found = []
    for name, width in SHORT.items():
        data = _joined(table[name], np.uint8)
        values = np.zeros((len(data) // width, 8), np.uint8)
        if len(data):
            at = np.arange(len(size)) + first * (width - 1)
            for byte in range(width):
                values[:, byte] = data[at + byte * size]
        found.append(values.view(np.uint64).ravel())
    shingles, steps, counts, documents = found
    sums = np.append(np.uint64(0), np.cumsum(steps))
    texts = (sums[1:] - sums[first]).astype(np.uint16)
    return sizes, shingles, texts, counts.astype(np.uint32), documents.astype(np.int64)


def _places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the place of its row's first value, and the number of values in that row."""
    return np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)


def _by_byte(values: np.ndarray, width: int, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The lowest ``width`` bytes of each value, ordered within each row by their place in the value."""
    found, own = np.empty(len(values) * width, np.uint8), values.astype(np.uint64).view(np.uint8).reshape(-1, 8)
    at = np.arange(len(values)) + first * (width - 1)
    for byte in range(width):
        found[at + byte * size] = own[:, byte]
    return found.view(f"V{width}")


def _count_documents(table: pa.Table) -> pa.Table:
    """Adds the number of documents to each shingle and drops those of one document."""
    if table["to"][0].as_py() < 0:
        return table
    sizes, shingles, texts, counts, _ = _read_short(table)
    _, at = np.unique(shingles, return_inverse=True)
    documents = np.bincount(at, np.where(texts == SEVERAL, counts, 1)).astype(np.int64)[at]
    shared = documents > 1
    edges = np.append(0, np.cumsum(shared)[np.cumsum(sizes) - 1])
    return pa.Table.from_batches([
        _short_rows(table["to"], table["block"], edges, shingles[shared], texts[shared], counts[shared], documents[shared])
    ])


def _weigh(total: int, similarity: float, parts: int):
    """Group function: the texts of one block with their weighted shingles and bands."""

    def weigh(table: pa.Table) -> pa.Table:
        own = np.asarray(table["to"]) < 0
        stayed, table = table.filter(pa.array(own)), table.filter(pa.array(~own))
        named = pc.equal(pc.binary_length(stayed["texts"]), 0)
        about, common = stayed.filter(named), stayed.filter(pc.invert(named))
        keys, sizes = _joined(about["shingles"], "V16"), _joined(about["counts"], np.uint32)
        dealt, shingles, text, count, documents = _read_short(table)
        shingles = _whole_hashes(np.repeat(np.asarray(table["to"]), dealt), shingles, parts).view(np.int64)
        several = text == SEVERAL
        order = np.argsort(shingles[several])
        frequent, frequency = shingles[several][order], documents[several][order]
        occurring = _joined(common["shingles"], np.int64)
        shingles = np.append(shingles[~several], occurring)
        text = np.append(text[~several], _joined(common["texts"], np.uint16))
        count = np.append(count[~several], _joined(common["counts"], np.uint32))
        documents = np.append(documents[~several], frequency[np.searchsorted(frequent, occurring)])
        weight = count * (1 + np.log(total / documents))
        # Shingles of one document only.
        repeated = np.bincount(text, count, minlength=len(keys))
        alone = (sizes - repeated) * (1 + np.log(total))
        shared = np.bincount(text, weight, minlength=len(keys))
        whole = shared + alone
        # Among copies, the shared ones may weigh as much as those of one document.
        chosen = (repeated > 0) & (repeated >= similarity * sizes * (1 - SLACK))
        number = np.cumsum(chosen) - 1
        kept = chosen[text]
        shingles, text, weight, count = shingles[kept], number[text[kept]], weight[kept], count[kept]
        order = np.lexsort((shingles, text))
        shingles, text, weight, count = shingles[order], text[order], weight[order], count[order]
        keys, texts = keys[chosen], int(chosen.sum())
        bands = _bands(shingles, weight, text, keys, alone[chosen])
        groups = np.bincount(text * GROUPS + shingles % GROUPS, weight, minlength=texts * GROUPS).astype(np.float32)
        each = np.arange(texts)
        return pa.table({
            "text_key": pa.array([k.tobytes() for k in keys], pa.binary()),
            "shingles": lists(pa.array(shingles), text, texts),
            "weights": lists(pa.array(weight.astype(np.float32)), text, texts),
            "counts": lists(pa.array(count.astype(np.int32)), text, texts),
            "whole": pa.array(whole[chosen]),
            "bands": lists(pa.array(bands.view(np.int64).ravel()), np.repeat(each, BANDS), texts),
            "groups": lists(pa.array(groups), np.repeat(each, GROUPS), texts),
        })

    return weigh


CODES = byte_codes(fold_case=True)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text in order of text number: hash, text, count."""
    grams, inside = words.grams(SHINGLE)
    hashes, text = grams[inside], words.text[: len(grams)][inside]
    size = np.bincount(words.text, minlength=words.texts)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    if len(short):
        begin = np.searchsorted(words.text, short)
        hashes = np.concatenate([hashes, words.spans(begin, begin + size[short])])
        text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order].view(np.int64), text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes[first], text[first], np.diff(np.append(first, len(hashes)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the low 32 bits."""
    return (bits.astype(np.uint32).astype(np.float32) + np.float32(1)) * np.float32(2.0**-32)


def _draw(hashes: np.ndarray, log_weight: np.ndarray, starts: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle that each text draws, and the logarithm of its cost, which is the least of the text."""
    # r and c follow Gamma(2, 1), b is uniform; all depend on the shingle and k alone.
    half = np.uint64(32)
    one = mix(hashes + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    two = one * np.uint64(0xD1342543DE82EF95) + np.uint64(k)
    two ^= two >> np.uint64(29)
    b = _uniform((one * np.uint64(0xDA942042E4DD58B5)) >> half)
    r = -np.log(_uniform(one) * _uniform(one >> half))
    log_c = np.log(-np.log(_uniform(two) * _uniform(two >> half)))
    t = np.floor(log_weight / r + b)
    cost = log_c - r * (t - b + 1)
    least = np.minimum.reduceat(cost, starts)
    hit = np.flatnonzero(cost == least[owner])
    at = hit[np.searchsorted(hit, starts)]
    return mix(hashes[at] + t[at].astype(np.int64).view(np.uint64) * np.uint64(0xA24BAED4963EE407)), least


def _bands(shingles: np.ndarray, weight: np.ndarray, text: np.ndarray, keys: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Keys of the bands of each text.

    The least cost among shingles follows an exponential distribution with their weight as
    its rate.  So one draw stands for all shingles that no other text has, of weight ``alone``.
    """
    bands = np.empty((len(keys), BANDS), np.uint64)
    if not len(keys):
        return bands
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    hashes, log_weight = shingles.view(np.uint64), np.log(weight).astype(np.float32)
    seeds = np.frombuffer(keys.tobytes(), np.uint64)[::2]
    log_alone = np.log(np.maximum(alone, 1e-30))
    for band in range(BANDS):
        key = np.full(len(keys), band, np.uint64)
        for k in range(band * ROWS, band * ROWS + ROWS):
            drawn, cost = _draw(hashes, log_weight, starts, text, k)
            other = mix(seeds + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            # The largest number is 1, whose logarithm is 0.
            other_cost = np.log(np.maximum(-np.log(_uniform(other >> np.uint64(32))), 1e-30)) - log_alone
            drawn = np.where(other_cost < cost, other, drawn)
            key = mix(key * np.uint64(31) + drawn)
        bands[:, band] = key
    return bands


@F.arrow_udf(DoubleType())
def _alike(
    x: pa.Array, wx: pa.Array, nx: pa.Array, whole_x: pa.Array, y: pa.Array, wy: pa.Array, ny: pa.Array, whole_y: pa.Array,
    rarest: pa.Array, documents: pa.Array,
) -> pa.Array:
    """Weighted Jaccard similarity of two texts from their shared shingles, weights, counts and whole weights.

    ``rarest`` is the weight of a shingle of one document, and ``documents`` the size of the bucket in which they met.
    """

    def bags(*columns):
        values, edges = [np.asarray(c.values) for c in columns], [np.asarray(c.offsets) for c in columns]
        for i in range(len(columns[0])):
            yield [v[e[i] : e[i + 1]] for v, e in zip(values, edges)]

    top, bucket = np.asarray(rarest), np.log(np.asarray(documents))
    whole_x, whole_y, result = np.asarray(whole_x), np.asarray(whole_y), np.empty(len(x))
    for n, ((a, wa, na), (b, wb, nb)) in enumerate(zip(bags(x, wx, nx), bags(y, wy, ny))):
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        more_a, more_b = _own_copies(wa, na, top[n], bucket[n]), _own_copies(wb, nb, top[n], bucket[n])
        both = np.minimum(wa[i] + more_a[i], wb[j] + more_b[j]).sum()
        result[n] = both / (whole_x[n] + more_a.sum() + whole_y[n] + more_b.sum() - both)
    return pa.array(result)


def _own_copies(weights: np.ndarray, counts: np.ndarray, rarest: float, bucket: float) -> np.ndarray:
    """What shingles weigh more if the documents of one bucket (the logarithm of their number) count as copies."""
    frequency = np.maximum(rarest - weights.astype(np.float64) / counts, 0)  # its logarithm
    return counts * (frequency - np.clip(2 * (frequency - bucket), 0, frequency))
