"""Expected severity of toxic texts, by ordinal regression on the words they hold.

A cumulative-link model says how likely a text is above each grade:
P(grade > k) = sigmoid(w . x - threshold_k).  All thresholds share the weights w, and
they are ordered, so a word that makes the first step likelier does so for all.

Words are runs of letters in lower ASCII case.  The features are the words that occur
clearly more often in toxic texts than in others; an L1 penalty drops those among them that add
nothing.  The model is fitted on at most about ``LABELLED`` labelled texts, whose
features (a few numbers each) are gathered where the session runs.

A text enters as its *bag*, the hashes and counts of its words (``word_bag``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize
from hourlake.llm.words import blocks, byte_codes, lists

LABELLED = 50_000
#: Least log-likelihood ratio of a telling word.
EVIDENCE = 15.0
PENALTY = 2e-4

_LETTERS = {*range(65, 91), *range(97, 123), *range(128, 256)}
_CODES = byte_codes(bytes(b for b in range(256) if b not in _LETTERS), fold_case=True)


def _bags(texts: pa.Array, chosen: np.ndarray | None = None) -> pa.Array:
    """Different words of each text with their counts; only the ``chosen`` (sorted) if given."""
    parts = []
    for words in blocks(texts, _CODES):
        value, text = words.hashes.view(np.int64), words.text
        if chosen is not None:
            wanted = np.isin(value, chosen)
            value, text = value[wanted], text[wanted]
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(value)))
        rows = pa.StructArray.from_arrays([pa.array(value[first]), pa.array(count)], ["word", "n"])
        parts.append(lists(rows, text[first], words.texts))
    return pa.concat_arrays(parts) if parts else pa.array([], BAG)


def word_bag(text: str = "text") -> Column:
    """The different words of a text column with their counts; null counts as empty."""
    return F.arrow_udf(lambda texts: _bags(texts), BAG_SQL)(text)


BAG = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))
BAG_SQL = "array<struct<word:bigint,n:bigint>>"


def telling_words(labelled: DataFrame, bag: str = "bag", toxic: str = "toxic") -> np.ndarray:
    """Hashes of the words that clearly set toxic texts (above 0) apart from others (0)."""
    flag = F.when(F.col(toxic) > 0, 1).otherwise(0)
    total = labelled.agg(F.sum(flag), F.count("*")).first()
    bad, every = total[0] or 0, total[1]
    counts = labelled.select(F.explode(bag).alias("w"), flag.alias("bad")).groupBy("w.word").agg(
        F.sum("bad").alias("a"), F.count("*").alias("n")
    )
    expected = F.col("n") * (bad / max(every, 1))
    rest, left = F.col("n") - F.col("a"), F.col("n") - expected
    ratio = 2 * (F.col("a") * F.log(F.col("a") / expected) + F.when(rest > 0, rest * F.log(rest / left)).otherwise(0))
    found = counts.where("a > 0").where((F.col("a") > expected) & (ratio >= EVIDENCE)).select("word").toArrow()
    return np.sort(found["word"].to_numpy().astype(np.int64))


def grade_by_hits(labelled: DataFrame, bag: str = "bag", toxic: str = "toxic") -> DataFrame:
    """Add ``grade`` to texts labelled toxic or not: 0 if not, else 1 to 3 by thirds of how many telling words they hold."""
    words = telling_words(labelled, bag, toxic)

    @F.arrow_udf("double")
    def hits(bags: pa.Array) -> pa.Array:
        row, word, n = _entries(bags)
        return pa.array(np.bincount(row, np.isin(word, words) * n, len(bags)))

    thirds = labelled.where(F.col(toxic) > 0).agg(F.percentile_approx(hits(bag), [1 / 3, 2 / 3])).first()[0] or []
    steps = sum(((hits(bag) > third).cast("int") for third in thirds), F.lit(1))
    return labelled.withColumn("grade", F.when(F.col(toxic) > 0, steps).otherwise(0))


@dataclass
class SeverityModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def column(self):
        """Column function: struct of ``severity`` (the expected grade) and ``toxic`` (chance of a grade above 0)."""

        @F.arrow_udf("struct<severity:double,toxic:double>")
        def severity(texts: pa.Array) -> pa.Array:
            bags = _bags(texts, self.words)
            above = self.above(*_matrix(bags, self.words), len(bags))
            return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0].copy())], ["severity", "toxic"])

        return severity

    def above(self, row: np.ndarray, word: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Chance of each row to be above each grade but the last."""
        score = np.bincount(row, self.weights[word] * value, rows)
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of each entry."""
    flat = bags.flatten()
    row = np.repeat(np.arange(len(bags)), bags.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return row, flat.field("word").to_numpy(), flat.field("n").to_numpy()


def _matrix(bags: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and value (1 + ln count) of the entries whose word is in ``words`` (sorted)."""
    row, word, n = _entries(bags)
    known = np.isin(word, words)
    return row[known], np.searchsorted(words, word[known]), 1 + np.log(n[known])


def fit_severity(labelled: DataFrame, bag: str = "bag", grade: str = "grade") -> SeverityModel:
    """Fit on texts with an integer grade from 0 (not toxic) up; rows without a grade take no part.

    Without toxic rows every text gets a severity near 0.
    """
    graded = labelled.where(F.col(grade).isNotNull())
    words = telling_words(graded, bag, grade)

    @F.arrow_udf(BAG_SQL)
    def telling(bags: pa.Array) -> pa.Array:
        row, word, n = _entries(bags)
        known = np.isin(word, words)
        kept = pa.StructArray.from_arrays([pa.array(word[known]), pa.array(n[known])], ["word", "n"])
        return lists(kept, row[known], len(bags))

    table = graded.select(telling(bag).alias("bag"), F.col(grade).cast("int").alias("grade")).toArrow()
    y = table["grade"].to_numpy()
    row, word, value = _matrix(table["bag"].combine_chunks(), words)
    steps = max(int(y.max(initial=0)), 1)
    target = (y[:, None] > np.arange(steps)).astype(np.float64)
    start = np.clip(target.mean(axis=0) if len(y) else np.full(steps, 1e-3), 1e-3, 1 - 1e-3)
    return _descend(SeverityModel(words, np.zeros(len(words)), np.log(1 / start - 1)), row, word, value, y)


def _descend(model: SeverityModel, row, word, value, y, rounds: int = 600) -> SeverityModel:
    """Accelerated proximal gradient steps on the likelihood of the grades, with an L1 penalty on the weights."""
    if not len(y):
        return model
    n, steps, size = len(y), len(model.thresholds), len(model.words)
    v = np.ones(size + 1)
    for _ in range(30):  # largest eigenvalue of X'X / n, with a constant
        v /= np.linalg.norm(v)
        out = np.bincount(row, v[word] * value, len(y)) + v[size]
        v = np.append(np.bincount(word, out[row] * value, size), out.sum()) / n
    rate = 2 / (np.linalg.norm(v) * steps + 1e-3)
    at = np.concatenate([model.weights, -model.thresholds])
    ahead, momentum = at, 1.0
    for _ in range(rounds):
        score = np.bincount(row, ahead[word] * value, len(y))
        # P(grade = k) is a difference of neighbouring chances; outer ones are 1 and 0.
        p = np.hstack([np.ones((len(y), 1)), _sigmoid(score[:, None] + ahead[size:]), np.zeros((len(y), 1))])
        slope = p * (1 - p)
        own = np.maximum(p[np.arange(len(y)), y] - p[np.arange(len(y)), y + 1], 1e-9)
        pull = np.zeros_like(p)
        pull[np.arange(len(y)), y] += slope[np.arange(len(y)), y] / own
        pull[np.arange(len(y)), y + 1] -= slope[np.arange(len(y)), y + 1] / own
        pull = np.clip(pull[:, 1:-1], -5, 5)
        rise = np.concatenate([np.bincount(word, pull.sum(axis=1)[row] * value, size), pull.sum(axis=0)]) / n
        new = ahead + rate * rise
        new[:size] = np.sign(new[:size]) * np.maximum(np.abs(new[:size]) - rate * PENALTY, 0)
        new[size:] = np.minimum.accumulate(new[size:] - 1e-6 * np.arange(steps))  # thresholds stay in order
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, at, momentum = new + (momentum - 1) / after * (new - at), new, after
    return SeverityModel(model.words, at[:size], -at[size:])


def bounded(labelled: DataFrame, doc_id: str = "doc_id", rows: int = LABELLED) -> DataFrame:
    """About ``rows`` of the labelled texts, chosen by a hash of their ids; all if there are fewer."""
    share = min(1.0, rows / max(labelled.count(), 1))
    return materialize(labelled.where(F.pmod(F.xxhash64(doc_id, F.lit("labelled")), F.lit(1 << 30)) < int(share * (1 << 30))))
