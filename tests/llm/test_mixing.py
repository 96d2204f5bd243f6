import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hourlake.llm.mixing import count_words, mix_sources, repeat_taken, source_targets


def brute_targets(sizes, weights=(5, 2, 1), epochs=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        share = (total - sum(capped.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if share * weight[s] > epochs * sizes[s]]
        if not over:
            return capped | {s: share * weight[s] for s in free}
        capped.update({s: epochs * sizes[s] for s in over})


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    rows = []
    for source, n in [("a", 40), ("b", 2000), ("c", 300), ("Z", 10), ("é", 500), (None, 60), ("d", 0), ("e", 3)]:
        rows += [(len(rows) + i, source, rng.randrange(0, 300), rng.choice([None, 0.25, 1.0])) for i in range(n)]
        rows += [(len(rows), source, 0, 1.0)] if source == "d" else []
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[1]] += r[2]
    want = brute_targets(dict(sizes))
    for r in source_targets(docs).collect():
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], abs_tol=1e-6)
    mixed = mix_sources(docs, "size", "quality").collect()
    taken = defaultdict(int)
    for r in mixed:
        taken[r.source] += r.taken
        whole = int(round(r.target) // r.source_size) if r.source_size else 0
        assert whole * r["size"] <= r.taken <= min(whole + 1, 3) * r["size"]
    assert len(mixed) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = mix_sources(docs.repartition(5), "size", "quality").collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}


def test_heavier_documents_are_taken_more_often(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("small").alias("source"), F.lit(1).alias("size"),
        F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"),
    ).union(spark.range(20_000).selectExpr("id + 20000", "'tiny'", "1", "1.0"))
    got = mix_sources(docs, "size", "quality", weights=(1, 3)).where("source = 'small' and taken > 0")
    share = got.where("quality = 4").count() / got.count()
    assert 0.7 < share < 0.8


def test_odd_rows(spark):
    rows = [(1, "s", None, None, 3), (1, "s", None, None, 3), (None, None, 4, -1.0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, Target int")
    got = mix_sources(docs.fillna({"size": 0}), "size", "quality")
    assert sorted(r.taken for r in got.collect()) == [0, 0, 4] and repeat_taken(got, "size").count() == 1
    assert mix_sources(docs.limit(0), "size", "quality").count() == 0
    words = spark.createDataFrame([(" a b\tc\n",), ("",), (None,)], "text string").select(count_words(F.col("text")))
    assert [r[0] for r in words.collect()] == [2, 0, 0]
