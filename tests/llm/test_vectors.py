import numpy as np

from hourlake.llm import nearest as nearest_module
from hourlake.llm.lattice import decode, linked_vectors
from hourlake.llm.nearest import nearest

KIND = "vec_id long, embedding array<float>, label int"


def made_up_vectors(rng, n, size=24, copies=300):
    """Random vectors of various lengths, near copies, many equal ones and unusable ones."""
    x = rng.normal(size=(n, size)) * rng.uniform(0.5, 2, (n, 1))
    x[n // 2 : n // 2 + n // 5] = x[: n // 5] * 1.5 + rng.normal(size=(n // 5, size)) * 0.05
    x[-copies:] = x[0]
    rows = [(i, v.astype(np.float32).tolist(), i % 3) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None, *[1.0] * (size - 1)], [float("inf")] * size]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None)]
    return rows


def test_nearest_finds_what_brute_force_finds(spark):
    rows = made_up_vectors(np.random.default_rng(4), 3000)
    data = spark.createDataFrame(rows, KIND).repartition(3)
    got = {}
    for r in nearest(data, data.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    good = [r for r in rows if r[0] < 3000 or r[0] == 3009]
    ids, x = np.array([r[0] for r in good]), np.array([r[1] for r in good], np.float32).astype(float)
    found = 0
    asked = ids[ids % 20 == 0]
    assert sorted(got) == asked.tolist()
    for i in asked:
        score = x @ x[ids == i][0]
        order = [j for j in np.lexsort((ids, -np.round(score, 9))) if ids[j] != i][:20]
        assert len(got[i]) == 20 and all(abs(s - score[ids == v][0]) < 1e-9 for v, s in got[i])
        found += len({v for v, _ in got[i]} & set(ids[order].tolist()))
    assert found / (20 * len(asked)) >= 0.9


def clustered(rng, n, size=32, clusters=40):
    """Vectors of one length around common centres."""
    centre = rng.normal(size=(clusters, size))
    x = centre[rng.integers(0, clusters, n)] + rng.normal(size=(n, size)) * 0.12
    return x / np.linalg.norm(x, axis=1)[:, None]


def test_larger_tables_of_clusters_are_searched_in_part(spark, monkeypatch):
    """Queries skip most regions of clustered vectors, and still find nine in ten neighbours."""
    monkeypatch.setattr(nearest_module, "ROWS_PER_TASK", 500)
    x = clustered(np.random.default_rng(3), 16_000)
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    asked = np.arange(0, len(x), 80)
    got = {}
    for r in nearest(data, data.where("vec_id % 80 = 0"), k=10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    score = x[asked] @ x.T
    score[np.arange(len(asked)), asked] = -np.inf
    want = np.argsort(-score, axis=1)[:, :10]
    assert sum(len(got[i] & set(w.tolist())) for i, w in zip(asked.tolist(), want)) >= 0.9 * want.size

    longest = (x**2).sum(axis=1).max()
    points = nearest_module._project(x, longest)
    space = nearest_module.Space(longest, nearest_module._fit(data.toDF("id", "vector"), len(x), longest))
    region = space.region(points)
    space.boxes = {int(r): np.stack([points[region == r].min(axis=0), points[region == r].max(axis=0)]) for r in np.unique(region)}
    regions, gap = space.gaps(x[asked] @ nearest_module._directions(32)[:-1])
    reach = nearest_module._reach(x[asked], np.sort(score, axis=1)[:, -10], longest)
    assert len(regions) == 32 and (gap <= reach[:, None]).mean() < 0.5


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (None, [1.0, 1.0], 1)], KIND)
    assert [tuple(r) for r in nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    none = few.limit(0)
    assert nearest(none, none).count() == 0 and linked_vectors(none).count() == 0
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id) for r in linked_vectors(few).collect()) == [
        (-1, 0, None), (0, 1, 0), (1, 1, 0)]


def test_links_and_components(spark):
    rows = made_up_vectors(np.random.default_rng(8), 3000)
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, KIND).repartition(3)).collect()}
    x = np.array([r[1] for r in rows[:3000]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(3000) % 3
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want, have = near.sum(axis=1), np.array([got[i].n_links for i in range(3000)])
    assert (have <= want).all() and have.sum() >= 0.98 * want.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in [*range(3000, 3005), 3009])
    assert got[2999].component_id == min(np.flatnonzero(near[2999])) and got[2999].n_links >= 99


def test_near_but_unequal_vectors_are_linked(spark):
    """Pairs at a cosine of 0.98 to 0.99, each linked to nothing else."""
    rng = np.random.default_rng(12)
    x, side = (v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, 3000, 64)))
    side -= (side * x).sum(axis=1)[:, None] * x
    cosine = rng.uniform(0.9802, 0.99, (3000, 1))
    other = cosine * x + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, other]))]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    linked = [r for r in got if r.n_links]
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 3000 for r in linked)
    assert len(linked) >= 0.98 * len(rows)


def test_decoded_points_are_nearest_in_the_lattice():
    points = np.random.default_rng(1).normal(size=(50, 8)) * 2
    whole, half = decode(points) / 2
    assert (whole.sum(axis=1) % 2 == 0).all() and ((half - 0.5).sum(axis=1) % 2 == 0).all()
    near = np.minimum(((points - whole) ** 2).sum(axis=1), ((points - half) ** 2).sum(axis=1))
    assert near.max() <= 1 + 1e-9  # the lattice's covering radius
