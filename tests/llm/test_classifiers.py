import random

import numpy as np
from pyspark.sql import functions as F

from hourlake.llm import quality
from hourlake.llm.quality import describe, features, fit_quality, isotonic
from hourlake.llm.toxicity import PENALTY, bounded, fit_severity, grade_by_hits, telling_words, word_bag


def made_up_texts(rng, n):
    """Plain sentences, and junk: shouted, full of marks, or one line again and again."""
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        text = " ".join(words)
        if not good:
            text = rng.choice([text.upper() + "!!", " ".join(w + "$$$" for w in words), "buy now\n" * 30])
        rows.append((i, text, int(good)))
    return rows


def test_quality_on_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(random.Random(1), 900), "doc_id long, text string, label int")
    docs = docs.withColumn("statistics", describe())
    score = fit_quality(docs.where("doc_id % 3 > 0")).column()
    held_out = docs.where("doc_id % 3 = 0").select("label", score("statistics").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in held_out)
    assert sum((r.score >= 0.5) == r.label for r in held_out) >= 0.97 * len(held_out)


def test_quality_of_odd_texts_and_labels(spark):
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x" * 3_000_000,), ("\U0001f642 " * 10,)], "text string")
    docs = spark.createDataFrame(made_up_texts(random.Random(2), 100), "doc_id long, text string, label int")
    docs = docs.withColumn("statistics", describe())
    for labelled, want in ((docs, None), (docs.limit(0), 0.5), (docs.where("label = 1"), 1.0), (docs.withColumn("label", F.lit(None)), 0.5)):
        got = [r[0] for r in odd.select(fit_quality(labelled).column()(describe())).collect()]
        assert all(0 <= s <= 1 if want is None else s == want for s in got)


def with_insults(rng, n):
    """Made-up sentences; toxic ones hold one to eight of three invented insults."""
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(rng.randrange(10, 300))]
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        for _ in range([0, 1, 3, 8][grade]):
            words.insert(rng.randrange(len(words)), rng.choice(["Zorp", "zulk!!", "ZEMBO"]))
        rows.append((i, " ".join(words), grade, int(grade > 0)))
    return rows


def test_severity_follows_the_grades(spark):
    docs = spark.createDataFrame(with_insults(random.Random(3), 1500), "doc_id long, text string, grade int, toxic int")
    docs = docs.withColumn("bag", word_bag())
    severity = fit_severity(docs.where("doc_id % 3 > 0")).column()
    held_out = docs.where("doc_id % 3 = 0").select("grade", severity("text").alias("s")).select("grade", "s.*").collect()
    assert sum((r.toxic >= 0.5) == (r.grade > 0) for r in held_out) >= 0.98 * len(held_out)
    assert sum(abs(r.severity - r.grade) for r in held_out) / len(held_out) < 0.35
    graded = grade_by_hits(docs).groupBy("grade").agg(F.min("toxic"), F.max("toxic"), F.count("*")).collect()
    assert {r.grade for r in graded} >= {0, 1, 3} and all(r[1] == r[2] == (r.grade > 0) for r in graded)


def test_severity_without_toxic_texts(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "", None)], "doc_id long, text string, grade int")
    docs = docs.withColumn("bag", word_bag())
    for labelled in (docs, docs.limit(0)):
        severity = fit_severity(bounded(labelled)).column()
        assert all(0 <= r[0].severity < 0.1 for r in docs.select(severity("text")).collect())


def test_summed_equations_equal_those_of_all_rows(spark):
    docs = spark.createDataFrame(made_up_texts(random.Random(4), 200), "doc_id long, text string, label int").repartition(5)
    rows = docs.select(describe().alias("statistics"), F.col("label").cast("double"), (F.col("doc_id") % 3).alias("fold")).collect()
    centre, spread = np.full(16, 0.3), np.full(16, 0.7)
    sums = quality._normal_equations(spark.createDataFrame(rows).repartition(4), centre, spread)
    for fold in range(3):
        own = [r for r in rows if r.fold == fold]
        x = features((np.array([r.statistics for r in own]) - centre) / spread)
        x = np.column_stack([x, [r.label for r in own]])
        assert np.allclose(sums[fold], x.T @ x)


def test_isotonic_levels_are_the_least_squares_ones():
    rng = np.random.default_rng(5)
    at, y, n = np.arange(40.0), rng.uniform(size=40) + np.arange(40) / 60, rng.integers(1, 9, 40)
    mean = lambda a, b: np.average(y[a : b + 1], weights=n[a : b + 1])
    want = [max(min(mean(a, b) for b in range(i, 40)) for a in range(i + 1)) for i in range(40)]
    steps, levels = isotonic(list(zip(at, y, n)))
    assert np.allclose(np.interp(at * (2 / quality.BINS) - 0.5, steps, levels), want)


def test_no_other_weights_explain_the_grades_better(spark):
    docs = spark.createDataFrame(with_insults(random.Random(6), 600), "doc_id long, text string, grade int, toxic int")
    bags = docs.select("grade", word_bag().alias("bag"))
    model, rows = fit_severity(bags), bags.collect()
    assert len(telling_words(bags, toxic="grade")) == len(model.words) >= 3
    x = np.zeros((len(rows), len(model.words)))
    for i, r in enumerate(rows):
        for word, n in r.bag:
            x[i, model.words == word] = 1 + np.log(n)
    grade = np.array([r.grade for r in rows])

    def cost(weights, thresholds):
        above = 1 / (1 + np.exp(thresholds - (x @ weights)[:, None]))
        above = np.column_stack([np.ones(len(x)), above, np.zeros(len(x))])
        chance = above[np.arange(len(x)), grade] - above[np.arange(len(x)), grade + 1]
        return -np.log(chance).mean() + PENALTY * np.abs(weights).sum()

    best, rng = cost(model.weights, model.thresholds), np.random.default_rng(7)
    for _ in range(200):
        move = rng.normal(size=len(model.words) + 3) * 0.05
        assert best <= cost(model.weights + move[3:], model.thresholds + move[:3]) + 1e-4
