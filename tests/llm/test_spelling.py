import random
import re
from collections import Counter, defaultdict

import pytest

from hourlake.llm import spelling
from hourlake.llm.spelling import one_letter_apart, spelling_variants


def near(a, b):
    """Edit distance of exactly one, by trying every change at every place."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(texts, length, times):
    seen = Counter()
    for t in texts:
        seen.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in seen.items() if len(w) >= length and k >= times}
    around, by_size = {}, defaultdict(list)
    for w in n:
        by_size[len(w)].append(w)
    for w in n:
        others = [v for size in (-1, 0, 1) for v in by_size[len(w) + size] if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        around[w] = (len(others), best if best and n[best] >= 2 * n[w] else None)
    for w, (count, form) in around.items():
        root = w
        while around[root][1]:
            root = around[root][1]
        yield w, form, root, n[w], count, form and n[form]


def made_up_texts(rng):
    """Random words from few letters, so that many are near; made-up misspellings; odd and very long words."""
    words = ["".join(rng.choices("abeÉénst", k=rng.randrange(4, 9))) for _ in range(900)]
    words += ["e" * 17, "e" * 18, "e" * 40 + "a", "e" * 40 + "b", "banana" * 50, "banana" * 50 + "s", "Straße", "strasse", "éÉ÷×ñ"]
    texts = [" ".join(rng.choices(words, [1 / (i + 3) for i in range(len(words))], k=60)) for _ in range(400)]
    return texts + [None, "", "1,2", ", ".join(words[-9:])] * 3


@pytest.mark.parametrize("length, times", [(5, 3), (1, 1)])
def test_same_forms_as_comparing_all_words(spark, length, times):
    texts = made_up_texts(random.Random(length))
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(4)
    got = [tuple(r) for r in spelling_variants(docs, length=length, times=times).collect()]
    assert sorted(got) == sorted(brute(texts, length, times))
    assert spelling_variants(docs.limit(0)).count() == 0


def test_blocks_of_the_trie_lose_no_pair(spark, monkeypatch):
    """With small blocks, words are sent to several of them, and equal counts are dealt over parts."""
    monkeypatch.setattr(spelling, "BLOCK", 3)
    texts = made_up_texts(random.Random(3))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(tuple(r) for r in spelling_variants(docs).collect()) == sorted(brute(texts, 5, 3))


def test_one_letter_apart():
    rng = random.Random(4)
    for _ in range(20_000):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(6))) for _ in "xy")
        assert one_letter_apart(a, b) == near(a, b)
