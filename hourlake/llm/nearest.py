"""Approximate search for the largest inner products, with a statistical stopping test.

Each vector gets one more component, so that all have the length of the longest; then
the largest inner product is the smallest distance.  Stable (Gaussian) projections to
``PROJECTED`` dimensions are indexed by a kd-tree.  A query takes the tree's leaves in
order of their projected distance and compares their vectors exactly.

A vector at distance r has a projected squared distance of r^2 times a chi-square
variable.  The search stops when a vector nearer than the current k-th would lie beyond
the next leaf with a chance of at most 1 - ``CERTAINTY``.

The tree's upper levels are fitted on a sample and deal all rows over regions, which tasks search.
A query first goes to its nearest region.  What it finds there bounds its distance, and it then
goes only to the regions that the stopping test does not rule out; in vectors that form
clusters, these are few.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourlake.llm.frames import materialize
from hourlake.llm.vectors import matrix, usable

PROJECTED = 8
CERTAINTY = 0.95
LEAF = 128
#: Rows that the upper levels of the tree are fitted on, and the most regions they make.
SAMPLE = 65_536
REGIONS = 2048
#: Rows and queries that meet in a task, about.
ROWS_PER_TASK = 8192
QUERIES_PER_TASK = 8192

FOUND = "query_id bigint, id bigint, score double"


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query: query_id, rank, ``row_id``, score.

    Both tables have a bigint ``row_id`` and a ``vector`` column of equal length; other
    columns are ignored.  A row is never its own query's neighbour.  Ties go to the
    smaller id.  Rows without an id and vectors that are null, zero or hold null or
    non-finite components take no part.  Of repeated rows each counts.
    """
    data, asked = (
        df.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())
        for df in (rows, queries)
    )
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = data.agg(F.count("*"), F.max(square)).first()
    space = Space(longest or 0.0, _fit(data, n, longest or 0.0))
    # Regions are boxes around the projections of all their rows; a very full one is dealt over several parts.
    placed = materialize(data.withColumn("place", _place(space, False)("vector")).select("id", "vector", "place.*"))
    edges = [f(F.get("point", F.lit(i))) for f in (F.min, F.max) for i in range(PROJECTED)]
    about = {r[0]: r[1:] for r in placed.groupBy("region").agg(F.count("*"), *edges).collect()}
    space.boxes = {region: np.array(box, np.float64).reshape(2, -1) for region, (_, *box) in about.items()}
    parts = {region: -(-size // ROWS_PER_TASK) for region, (size, *_) in about.items()}

    def meet(wanted: DataFrame) -> DataFrame:
        """The best rows of the region in the column ``region`` for every query."""
        wanted = materialize(wanted)
        lots = {r[0]: -(-r[1] // QUERIES_PER_TASK) for r in wanted.groupBy("region").agg(F.count("*")).collect()}
        if not lots:
            return wanted.sparkSession.createDataFrame([], FOUND)
        sizes = wanted.sparkSession.createDataFrame([(r, parts[r], lots[r]) for r in lots], "region int, parts int, lots int")

        def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
            # Every row in its own share, once for each share of the other table.
            return df.join(F.broadcast(sizes), "region").withColumns({
                own[:-1]: F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), other[:-1]: F.explode(F.sequence(F.lit(0), F.col(other) - 1)),
            }).drop("parts", "lots")

        keys = ["region", "part", "lot"]
        return (
            dealt(placed.drop("point"), "parts", "lots").groupBy(*keys)
            .cogroup(dealt(wanted, "lots", "parts").groupBy(*keys))
            .applyInArrow(lambda own, some: _search(own, some, k, space.longest), FOUND)
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    home = asked.withColumn("place", _place(space, True)("vector")).select("id", "vector", "place.region", F.lit(None).cast("double").alias("worst"))
    first = materialize(best(meet(home)))
    # The k-th score so far, of queries that have k rows.
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst")).distinct()
    bounded = asked.join(bounds, "id", "left")
    more = bounded.withColumn("region", F.explode(_other_regions(space)("vector", "worst"))).select("id", "vector", "region", "worst")
    found = first.select("query_id", "id", "score").unionByName(meet(more))
    return best(found).select("query_id", "rank", F.col("id").alias(row_id), "score")


class Space:
    """The projected space: the splits of the tree's upper levels and the regions' boxes."""

    def __init__(self, longest: float, splits: list[tuple[int, float]]):
        self.longest, self.splits = longest, splits
        self.boxes: dict[int, np.ndarray] = {}

    def region(self, points: np.ndarray) -> np.ndarray:
        """Region of each point; node i of the tree has the nodes 2i + 1 and 2i + 2 below it."""
        node = np.zeros(len(points), np.int64)
        if self.splits:
            axis, border = (np.array(x) for x in zip(*self.splits))
            while (inner := node < len(axis)).any():
                at = node[inner]
                node[inner] = 2 * at + 1 + (points[inner, axis[at]] > border[at])
        return node

    def gaps(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All regions, and each target's squared distance to their boxes."""
        regions = np.array(sorted(self.boxes), np.int32)
        gap = [_gap(*self.boxes[int(r)], targets) for r in regions]
        return regions, np.stack(gap, axis=1) if gap else np.zeros((len(targets), 0))


def _gap(low: np.ndarray, high: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - targets, targets - high), 0) ** 2).sum(axis=1)


def _directions(size: int) -> np.ndarray:
    """The projections for vectors of ``size`` components and the added one; the same in every process."""
    return np.random.default_rng(11).normal(size=(size + 1, PROJECTED))


def _project(x: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
    return np.column_stack([x, rest]) @ _directions(x.shape[1])


def _fit(data: DataFrame, n: int, longest: float) -> list[tuple[int, float]]:
    """Axis and border of the tree's upper nodes: medians of a sample of about ``SAMPLE`` rows, level by level."""
    regions = min(REGIONS, n // ROWS_PER_TASK)
    levels = regions.bit_length() - 1 if regions else 0
    if levels < 1:
        return []
    share = min(1.0, SAMPLE / n)
    some = data.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
    points, splits = _project(matrix(some["vector"]), longest), []
    level = [points]
    for _ in range(levels):
        below = []
        for own in level:
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            border = float(np.median(own[:, axis])) if len(own) else 0.0
            splits.append((axis, border))
            high = own[:, axis] > border
            below += [own[~high], own[high]]
        level = below
    return splits


def _place(space: Space, query: bool):
    """Column function: projection and region of a vector; a query has no added component and goes to the nearest region."""

    @F.arrow_udf("struct<region:int,point:array<double>>")
    def place(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        if not len(x):
            return pa.array([], pa.struct([("region", pa.int32()), ("point", pa.list_(pa.float64()))]))
        if query:
            points = x @ _directions(x.shape[1])[:-1]
            regions, gap = space.gaps(points)
            region = regions[gap.argmin(axis=1)] if len(regions) else np.zeros(len(x))
        else:
            points = _project(x, space.longest)
            region = space.region(points)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * PROJECTED), pa.array(points.ravel()))
        return pa.StructArray.from_arrays([pa.array(region.astype(np.int32)), lists], ["region", "point"])

    return place


def _other_regions(space: Space):
    """Column function: the regions, but for its nearest, that may hold one of a query's k nearest rows."""

    @F.arrow_udf("array<int>")
    def others(vectors: pa.Array, worst: pa.Array) -> pa.Array:
        q = matrix(vectors)
        if not len(q):
            return pa.array([], pa.list_(pa.int32()))
        regions, gap = space.gaps(q @ _directions(q.shape[1])[:-1])
        reach = _reach(q, worst.to_numpy(zero_copy_only=False), space.longest)
        wanted = gap <= reach[:, None]
        if len(regions):
            wanted[np.arange(len(q)), gap.argmin(axis=1)] = False
        return pa.array([regions[own] for own in wanted], pa.list_(pa.int32()))

    return others


def _reach(q: np.ndarray, worst: np.ndarray, longest: float) -> np.ndarray:
    """Projected squared distance at which a search stops, given the k-th score so far; no end without k scores."""
    distance = np.maximum(longest + (q**2).sum(axis=1) - 2 * np.where(np.isnan(worst), -np.inf, worst), 0)
    return _chi_square_quantile(CERTAINTY, PROJECTED) * distance + 1e-9 * (1 + longest)


def _chi_square_quantile(chance: float, freedom: int) -> float:
    """Quantile of the chi-square distribution with an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
        low, high = (x, high) if below < chance else (low, x)
    return low


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree that halves the widest dimension until ``LEAF`` points are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            leaves.append(own)
            continue
        part = points[own]
        widest = np.argmax(part.max(axis=0) - part.min(axis=0))
        own = own[np.argpartition(part[:, widest], len(own) // 2)]
        todo += [own[: len(own) // 2], own[len(own) // 2 :]]
    return leaves


def _search(own: pa.Table, wanted: pa.Table, k: int, longest: float) -> pa.Table:
    """The best ``k`` rows of ``own`` for each query, but for those below the query's k-th score so far."""
    names = ["query_id", "id", "score"]
    x, ids = matrix(own["vector"]), own["id"].to_numpy()
    q, query_ids = matrix(wanted["vector"]), wanted["id"].to_numpy()
    if not len(x) or not len(q):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
    points, targets = _project(x, longest), q @ _directions(q.shape[1])[:-1]
    leaves = _leaves(points)
    gap = np.stack([_gap(points[leaf].min(axis=0), points[leaf].max(axis=0), targets) for leaf in leaves], axis=1)
    order = np.argsort(gap, axis=1)
    before = wanted["worst"].to_numpy()
    best = np.repeat(np.where(np.isnan(before), -np.inf, before)[:, None], k, axis=1)
    hits, active = [(np.empty(0, np.int64), np.empty(0, np.int64))], np.arange(len(q))
    slack = 1e-9 * (1 + longest)
    for step in range(len(leaves)):
        leaf_of = order[active, step]
        going = gap[active, leaf_of] <= _reach(q[active], best[active].min(axis=1), longest)
        active, leaf_of = active[going], leaf_of[going]
        if not len(active):
            break
        for i in np.unique(leaf_of):
            asking, leaf = active[leaf_of == i], leaves[i]
            score = q[asking] @ x[leaf].T
            score[query_ids[asking][:, None] == ids[leaf]] = -np.inf
            both = np.hstack([best[asking], score])
            best[asking] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            a, b = np.nonzero((score >= best[asking].min(axis=1)[:, None] - slack) & (score > -np.inf))
            hits.append((asking[a], leaf[b]))
    a, b = (np.concatenate(h) for h in zip(*hits))
    score = np.concatenate([(q[a[i : i + 100_000]] * x[b[i : i + 100_000]]).sum(axis=1) for i in range(0, len(a), 100_000)] or [np.zeros(0)])
    sort = np.lexsort((ids[b], -score, a))
    a, b, score = a[sort], b[sort], score[sort]
    first = np.searchsorted(a, a)
    top = np.arange(len(a)) - first < k
    return pa.table([pa.array(query_ids[a[top]]), pa.array(ids[b[top]]), pa.array(score[top])], names)
