import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm.frames import text_key
from hourlake.llm.graph import components
from hourlake.llm import near_copies
from hourlake.llm.near_copies import keep_one_per_class, near_copy_classes, weighted_shingles


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def made_up_corpus(rng):
    """Random texts, near copies with changed words, half-alike texts, copies, short and empty texts."""
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", "one two", "One two", "one three", "x"]
    for n in (30, 100, 400, 2000):
        for _ in range(6):
            base = words(n)
            texts.append(" ".join(base))
            for changes in (1, n // 90, n // 8):
                copy = list(base)
                for at in rng.sample(range(n), changes):
                    copy[at] = "new"
                texts.append(" ".join(copy))
    return texts + texts[10:14]


def test_classes_hold_what_is_alike_and_nothing_else(spark):
    texts = made_up_corpus(random.Random(5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {bytes(r.text_key): r for r in near_copy_classes(docs).collect()}
    assert len(found) == len({t or "" for t in texts})
    group = {}
    for r in found.values():
        group[r.first_id] = r.class_id
    bags = {i: shingles(texts[i] or "") for i in group}
    for i in group:
        for j in group:
            if i < j and bags[i] and bags[j]:
                alike = len(bags[i] & bags[j]) / len(bags[i] | bags[j])
                if alike >= 0.87:
                    assert group[i] == group[j], (i, j, alike)
                if alike < 0.3:
                    assert group[i] != group[j], (i, j, alike)
    kept = keep_one_per_class(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))


def test_rare_shingles_weigh_more_at_any_frequency(spark):
    """Passages in 4% of the documents count for about half as much as text of one or two documents."""
    fresh = iter(range(10**6))
    words = lambda n: " ".join(f"w{next(fresh)}" for _ in range(n))
    notice, first, second, story = words(94), words(16), words(16), words(120)
    texts = [f"{notice} {words(10)}", f"{notice} {words(10)}", f"{story} {first}", f"{story} {second}"]
    texts += [f"{words(150)} {notice} {words(9)} {first} {words(9)} {second}" for _ in range(80)]
    texts += [words(12) for _ in range(2000 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    seen = Counter(s for t in texts for s in shingles(t))
    weigh = lambda found: sum(1 + math.log(len(texts) / seen[s]) for s in found)
    bags = [shingles(t) for t in texts[:4]]
    (plain_a, a), (plain_b, b) = (
        (len(x & y) / len(x | y), weigh(x & y) / weigh(x | y)) for x, y in (bags[:2], bags[2:])
    )
    assert plain_a > 0.8 > a + 0.05 and plain_b < 0.8 < b

    for parts in (1, 7):
        group = {r.first_id: r.class_id for r in near_copy_classes(docs.repartition(parts)).collect()}
        assert [group[i] for i in range(4)] == [0, 1, 2, 2]


def test_copies_of_a_large_group_are_found(spark):
    """Edited copies that make up half of all documents; their own number must not make them look less alike."""
    rng = random.Random(7)
    fresh = iter(range(10**6))
    base = [f"w{next(fresh)}" for _ in range(130)]
    texts = [" ".join(base)]
    for _ in range(300):
        copy = list(base)
        for at in (rng.randrange(5, 60), rng.randrange(70, 125)):
            copy[at] = f"w{next(fresh)}"
        texts.append(" ".join(copy))
    group = len(texts)
    texts += [" ".join(f"w{next(fresh)}" for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.first_id: r.class_id for r in near_copy_classes(docs).collect()}
    assert sum(classes[i] == 0 for i in range(group)) > 0.95 * group
    assert all(classes[i] == i for i in range(group, len(texts)))


def test_pairs_that_share_a_band_are_compared_at_any_similarity(spark):
    """At a similarity of 0.45, 6 in 10 pairs share a band, though few agree in half their draws."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    texts = []
    for _ in range(100):
        same = words(66)
        texts += [f"{same} {words(34)}", f"{same} {words(34)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copy_classes(docs, similarity=0.4).where("first_id != class_id").collect()
    assert all(r.first_id == r.class_id + 1 for r in found)
    assert len(found) > 45


def test_weights_follow_all_documents_however_they_are_dealt(spark):
    """A passage in a tenth of one partition's documents and in one of the other's 300."""
    rare = lambda i: f"only{i} in this one text"
    texts = [("a b c d e" if i % 10 == 0 else rare(i)) for i in range(300)]
    texts += ["a b c d e"] + [rare(i) for i in range(301, 600)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2)
    keyed = docs.select(text_key(docs.text).alias("text_key"), "text")
    for dealt in (keyed, keyed.repartition(5)):
        rows = weighted_shingles(dealt, 0.8).collect()
        assert len(rows) == 31
        assert all(r.weights == [pytest.approx(1 + math.log(600 / 31))] for r in rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "a b c d e f", 1), (7, "a b c d e f", 2), (7, "a b c d e f", 3), (None, "q r s t u v", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first_id int")
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "q r s t u v"), (7, "a b c d e f")]
    assert keep_one_per_class(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(50, 50), (61, 60), (60, 61)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b), near[b].add(a)
    want = {}
    for node in sorted(near):
        todo = [node] if node not in want else []
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = node
                todo += near[at]
    alone = {n for n in near if near[n] == {n}}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n not in alone}


def test_shuffled_shingles_take_less_than_their_hashes():
    rng = np.random.default_rng(3)
    n, parts = 20_000, near_copies.LEAST_PARTS
    hashes = rng.integers(0, 2**64, n, np.uint64)
    hashes[:2] = 0, 2**64 - 1
    texts, counts = np.sort(rng.integers(0, 8000, n)).astype(np.uint16), np.ones(n, np.uint32)
    texts[-5:] = near_copies.SEVERAL
    documents = rng.integers(1, 2**40, n)
    to, rest = near_copies._dealt(hashes, parts)
    edges = np.array([0, 7, 7, 9000, n])
    for known in (None, documents):
        rows = near_copies._short_rows(range(4), [5] * 4, edges, rest, texts, counts, known)
        sizes, *found = near_copies._read_short(pa.Table.from_batches([rows]))
        assert (sizes == np.diff(edges)).all()
        for value, was in zip(found, (rest, texts, counts, [] if known is None else known)):
            assert np.array_equal(value, was)
        assert (near_copies._whole_hashes(to, found[0], parts) == hashes).all()
        if known is None:
            sent = b"".join(x for c in ("shingles", "texts", "counts") for x in rows[c].to_pylist())
            assert len(pa.compress(sent, "lz4_raw", asbytes=True)) < 8 * n
