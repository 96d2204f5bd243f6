import random
from collections import Counter

from hourlake.llm.repeats import remove_repeats


def brute(texts, length):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return kept


def made_up_texts(rng):
    """Random words with shared passages, periodic stretches, copies, odd spaces and empty texts."""
    words = lambda n, kinds=5000: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    shared = [words(rng.randrange(4, 30)) for _ in range(6)]
    texts = [None, "", "  \n ", "a " * 40, "b c " * 30, " ".join(words(3000))]
    for _ in range(60):
        parts = [words(rng.randrange(0, 25)) for _ in range(4)]
        for p in parts:
            p += rng.choice(shared)
        texts.append(rng.choice([" ", "\n", "\t  "]).join(w for p in parts for w in p))
    near = texts[5].split(" ")
    near[100] = "other"
    return texts + texts[10:20] + [texts[10]] * 5 + [" ".join(near), " x y z " * 9]


def test_same_words_as_comparing_all_windows(spark):
    for seed, length in ((1, 12), (2, 35), (3, 5)):
        texts = made_up_texts(random.Random(seed))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
        got = remove_repeats(docs, length=length, seed=max(1, length // 2)).orderBy("doc_id").collect()
        want = brute(texts, length)
        assert [(r.n_words, r.n_removed, r.text or "") for r in got] == want
        assert [r.text is None for r in got] == [t is None for t in texts]
        assert all(sum(b - a for a, b in r.repeats) == r.n_removed for r in got)


def test_clashing_columns_repeated_rows_and_no_rows(spark):
    text = " ".join(str(i) for i in range(40))
    rows = [(1, text, "x", "y", 5), (1, text, "x", "y", 5), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, Copies string, n_words int")
    got = remove_repeats(docs)
    assert sorted((r.doc_id or 0, r.text or "", r.text_key or "", r.copies) for r in got.collect()) == [
        (0, "", "", 1), (1, "", "x", 2), (1, "", "x", 2)]
    assert remove_repeats(docs.limit(0)).count() == 0
