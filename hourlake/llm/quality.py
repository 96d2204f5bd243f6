"""Quality scores of texts from statistics of their characters, words and lines.

Random Fourier features of the standardised statistics approximate a Gaussian kernel.
Ridge regression on them needs only the sums X'X and X'y, which every partition adds up
for its rows.  The sums are kept for several folds, so models that leave a fold out
come for free: their errors choose the ridge penalty, and their scores on the fold left
out feed the isotonic calibration.

Statistics are computed once per text (``describe``); fitting and scoring need nothing
else, so labels meet a few numbers per document and never its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize
from hourlake.llm.words import blocks, byte_codes

FEATURES = 96
FOLDS = 5
PENALTIES = (1e-4, 1e-3, 1e-2, 1e-1, 1.0)
BINS = 400

STATISTICS = (
    "log_words", "letters", "capitals", "digits", "marks", "spaces", "non_ascii", "word_length", "word_length_spread",
    "different_words", "commonest_word", "repeated_pairs", "repeated_lines", "words_per_line", "marked_words", "capital_words",
)
_LINES = byte_codes(b"\n")
_WORDS = byte_codes()


def _classes() -> np.ndarray:
    """Kind of each byte: 0 other, 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 mark, 5 space."""
    kinds = np.zeros(256, np.int64)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91], kinds[48:58] = 2, 3
    kinds[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
    kinds[[9, 10, 11, 12, 13, 32]] = 5
    return kinds


_KIND = _classes()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, computed on whole texts; zeros for texts without words."""
    return np.concatenate([_block(w, l) for w, l in zip(blocks(texts, _WORDS), blocks(texts, _LINES))] or [np.zeros((0, len(STATISTICS)))])


def _block(words, lines) -> np.ndarray:
    n, out = words.texts, np.zeros((words.texts, len(STATISTICS)))
    if not len(words.hashes):
        return out
    count = np.bincount(words.text, minlength=n)
    some = np.maximum(count, 1)
    size = (words.end - words.start).astype(np.float64)
    kinds = _KIND[words.data]
    # Bytes by kind: between the first word of a text and the first of the next.
    has = np.flatnonzero(count)
    first = words.start[np.searchsorted(words.text, has)]
    for column, kind in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 5)):
        out[has, column] = np.add.reduceat((kinds == kind).astype(np.int64), first)
    out[has, 6] = np.add.reduceat((words.data >= 128).astype(np.int64), first)
    letters = np.maximum(out[:, 1:5].sum(axis=1), 1)
    out[:, 1:7] /= (letters + out[:, 5])[:, None]
    out[:, 0] = np.log1p(count)
    out[:, 7] = np.bincount(words.text, size, n) / some
    out[:, 8] = np.sqrt(np.maximum(np.bincount(words.text, size**2, n) / some - out[:, 7] ** 2, 0))
    different, most = _distinct(words.hashes, words.text, n)
    # Longer texts repeat words more; the power takes most of that out.
    out[:, 9], out[:, 10] = different / some**0.9, most / some
    pairs, inside = words.grams(2)
    owner = words.text[: len(pairs)][inside]
    different, _ = _distinct(pairs[inside], owner, n)
    out[:, 11] = 1 - different / np.maximum(np.bincount(owner, minlength=n), 1)
    in_lines = np.bincount(lines.text, minlength=n)
    different, _ = _distinct(lines.hashes, lines.text, n)
    out[:, 12] = 1 - different / np.maximum(in_lines, 1)
    out[:, 13] = np.log1p(count / np.maximum(in_lines, 1))
    last, before = kinds[words.end - 1], kinds[np.maximum(words.end - 2, words.start)]
    out[:, 14] = np.bincount(words.text, (last == 4) & (before == 4), n) / some
    out[:, 15] = np.bincount(words.text, (kinds[words.start] == 2) & (before == 2), n) / some
    out[count == 0] = 0
    return out


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: number of different values, and count of the commonest."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, owner[first], np.diff(np.append(first, len(values))))
    return np.bincount(owner[first], minlength=n), most


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def column(self):
        """Column function: the calibrated score, from 0 to 1, of a text's statistics."""

        @F.arrow_udf("double")
        def score(described: pa.Array) -> pa.Array:
            return pa.array(np.interp(features(_standard(described, self.centre, self.spread)) @ self.weights, self.steps, self.levels))

        return score


def describe(text: str = "text") -> Column:
    """The statistics of a text column as an array of numbers; null counts as empty."""

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        found = statistics(texts)
        ends = np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return described(text)


def features(standard: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant; the same in every process."""
    rng = np.random.default_rng(7)
    size = standard.shape[1]
    direction = rng.normal(size=(size, FEATURES)) / np.sqrt(2 * size)
    turn = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip(standard, -8, 8) @ direction + turn) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(standard), 1))])


def fit_quality(labelled: DataFrame, described: str = "statistics", label: str = "label") -> QualityModel:
    """Fit on all rows with a label of 0 or 1, from their statistics; other rows take no part.

    Without rows, or with rows of one label only, every score is the share of label 1
    (0.5 without rows).
    """
    rows = materialize(
        labelled.where(F.col(label).isin(0, 1)).select(
            F.col(described).alias("statistics"),
            F.col(label).cast("double").alias("label"),
            F.pmod(F.xxhash64(described), F.lit(FOLDS)).alias("fold"),  # equal texts share a fold
        )
    )
    places = range(len(STATISTICS))
    value = [F.get("statistics", F.lit(i)) for i in places]
    moments = rows.agg(F.avg("label"), *[F.avg(v) for v in value], *[F.stddev_pop(v) for v in value]).first()
    share = 0.5 if moments[0] is None else moments[0]
    centre = np.array([m or 0.0 for m in moments[1 : len(places) + 1]])
    spread = np.array([m or 1.0 for m in moments[len(places) + 1 :]])
    if share in (0.0, 0.5, 1.0) and rows.select("label").distinct().count() < 2:
        return QualityModel(centre, spread, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, share))
    sums = _normal_equations(rows, centre, spread)
    size = FEATURES + 1
    total = sum(sums.values())
    without = {fold: total - own for fold, own in sums.items()}

    def solve(s: np.ndarray, penalty: float) -> np.ndarray:
        ridge = np.eye(size) * penalty * max(s[size - 1, size - 1], 1)
        ridge[-1, -1] = 1e-9
        return np.linalg.solve(s[:size, :size] + ridge / size, s[:size, size])

    def error(penalty: float) -> float:
        found = 0.0
        for fold, own in sums.items():
            w = np.append(solve(without[fold], penalty), -1)
            found += w @ own @ w
        return found

    penalty = min(PENALTIES, key=error)
    left_out = {fold: solve(s, penalty) for fold, s in without.items()}
    steps, levels = _calibrate(rows, centre, spread, left_out)
    return QualityModel(centre, spread, solve(total, penalty), steps, levels)


def _normal_equations(rows: DataFrame, centre: np.ndarray, spread: np.ndarray) -> dict[int, np.ndarray]:
    """X'X with the labels as last column of X, by fold; added up by partition, then over all."""
    size = FEATURES + 2

    def add_up(batches):
        sums = {}
        for batch in batches:
            x = _standard(batch.column("statistics"), centre, spread)
            x = np.hstack([features(x), batch.column("label").to_numpy()[:, None]])
            fold = batch.column("fold").to_numpy()
            for f in np.unique(fold).tolist():
                own = x[fold == f]
                sums[f] = sums.get(f, 0) + own.T @ own
        for f, s in sums.items():
            yield pa.record_batch(
                [pa.array(np.full(size * size, f)), pa.array(np.arange(size * size)), pa.array(s.ravel())],
                ["fold", "cell", "total"],
            )

    parts = rows.mapInArrow(add_up, "fold bigint, cell bigint, total double")
    out: dict[int, np.ndarray] = {}
    for r in parts.groupBy("fold", "cell").agg(F.sum("total").alias("total")).collect():
        out.setdefault(r.fold, np.zeros(size * size))[r.cell] = r.total
    return {fold: s.reshape(size, size) for fold, s in out.items()}


def _standard(values: pa.Array, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return (values.flatten().to_numpy().reshape(-1, len(centre)) - centre) / spread


def _calibrate(rows: DataFrame, centre, spread, left_out: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the labels on scores of the models that did not see them."""

    @F.arrow_udf("double")
    def score(values: pa.Array, folds: pa.Array) -> pa.Array:
        x, fold, out = features(_standard(values, centre, spread)), folds.to_numpy(), np.zeros(len(folds))
        for f, weights in left_out.items():
            out[fold == f] = x[fold == f] @ weights
        return pa.array(out)

    scored = rows.select(F.round((score("statistics", "fold") + 0.5) * (BINS / 2)).alias("bin"), "label")
    return isotonic(scored.groupBy("bin").agg(F.avg("label"), F.count("*")).orderBy("bin").collect())


def isotonic(found: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Nearest rising levels to (bin, average label, rows), as points to interpolate between."""
    pools: list[list[float]] = []
    for at, label, n in found:
        pools.append([at, at, label, n])
        while len(pools) > 1 and pools[-2][2] >= pools[-1][2]:
            _, last, y, m = pools.pop()
            pool = pools[-1]
            pool[1], pool[2], pool[3] = last, (pool[2] * pool[3] + y * m) / (pool[3] + m), pool[3] + m
    edges = np.array([(a, b) for a, b, _, _ in pools], np.float64).ravel() * (2 / BINS) - 0.5
    return edges, np.repeat([y for _, _, y, _ in pools], 2)
