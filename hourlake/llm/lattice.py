"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length 1, projected at random to eight dimensions and decoded to
points of the E8 lattice, in ``TABLES`` independent tables.  The lattice is the union of
two shifted copies of D8; a vector is filed under the nearest point of either copy, its
own cell and a neighbouring one.  Vectors that share a cell are compared by cosine.

Equal vectors are compared once and count as often as they occur.  A cell with many
vectors is split into blocks that meet pairwise.  Cells are dealt over groups of a fixed size,
each compared by one task.  Tasks return one row per vector and cell, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize
from hourlake.llm.graph import components
from hourlake.llm.vectors import matrix, usable
from hourlake.llm.words import mix

COSINE = 0.98
TABLES = 6
#: Length of the lattice's unit, against unit vectors projected to eight dimensions.
CELL = 1.1
BLOCK = 1024
#: Rows that one task compares at a time, about.
TOGETHER = 16_384


def linked_vectors(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``row_id``, n_links, component_id.

    Rows are linked if their labels are equal and not null and their cosine is at least
    ``COSINE``.  ``component_id`` is the smallest id reachable by links.  Vectors that are
    null, zero or hold null or non-finite components have no links.  Rows repeated with
    the same id are linked to each other; a null id takes part but names no component
    unless it is alone.
    """
    own = F.when(
        usable(F.col(vector)) & F.col(label).isNotNull(),
        F.unhex(F.md5(F.concat_ws(":", F.col(label).cast("string"), F.col(vector).cast("string")))),
    )
    rows = df.select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), own.alias("key"))
    once = materialize(
        rows.where("key IS NOT NULL").groupBy("key").agg(
            F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        )
    )
    filed = materialize(once.select("key", "label", "copies", "vector", _cells()("vector").alias("cells")))
    places = filed.select("key", "label", F.explode("cells").alias("cell"))
    # Written first, so that Spark can split the join where a cell is very full.
    busy = materialize(places.groupBy("label", "cell").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (
        places.join(busy, ["label", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", "cell", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    )
    # A vector of a cell with b blocks is in b of its groups.
    rows_in_all = busy.agg(F.sum(F.col("n") * F.ceil(F.col("n") / BLOCK))).first()[0] or 0
    group = F.pmod(F.xxhash64("label", "cell", "one", "two"), F.lit(int(rows_in_all) // TOGETHER + 1))
    found = materialize(
        members.join(filed, "key")
        .groupBy(group.alias("group"))
        .applyInArrow(_compare, "key binary, links bigint, root binary")
        .groupBy("key", "root").agg(F.sum("links").alias("links"))
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    joined = once.select("key", "first", "copies").join(links, "key", "left").join(groups.toDF("key", "component"), "key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "key"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    result = joined.join(smallest, "component").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return rows.select("id", "key").join(result, "key", "left").select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def decode(points: np.ndarray) -> np.ndarray:
    """For each point the nearest one of D8 and of D8 + 1/2, as doubled integers: (2, points, 8)."""
    found = []
    for shift in (0.0, 0.5):
        near = np.rint(points - shift)
        error = points - shift - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        found.append(2 * near + 2 * shift)
    return np.stack(found).astype(np.int64)


def _cells():
    @F.arrow_udf("array<bigint>")
    def cells(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:  # vectors of one label may still differ in length
            x = np.array(vector.as_py(), np.float64)
            out.append(x / np.linalg.norm(x))
        keys = np.zeros((len(out), 2 * TABLES), np.int64)
        sizes = np.array([len(x) for x in out])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            unit, rng = np.stack([out[i] for i in own]), np.random.default_rng(int(size))
            for table in range(TABLES):
                points = unit @ rng.normal(size=(size, 8)) / CELL + rng.uniform(size=8)
                for copy, near in enumerate(decode(points)):
                    key = np.full(len(own), table, np.uint64)
                    for column in near.T:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.view(np.uint64))
                    keys[own, 2 * table + copy] = key.view(np.int64)
        return pa.array(list(keys), pa.list_(pa.int64()))

    return cells


def _compare(group: pa.Table) -> pa.Table:
    """Links within cells, or between two blocks of a cell: per vector and cell their number and a linked root."""
    sizes = group["vector"].combine_chunks().value_lengths().to_numpy()
    found = [_links(group.filter(pa.array(sizes == size))) for size in np.unique(sizes)]  # vectors of one label may differ in length
    keys = pa.concat_tables([table.select(["key"]) for table, *_ in found])["key"]
    first = np.cumsum([0, *[len(table) for table, *_ in found]])
    row = np.concatenate([at + rows for at, (_, rows, _, _) in zip(first, found)])
    root = np.concatenate([at + roots for at, (_, _, _, roots) in zip(first, found)])
    links = np.concatenate([links for _, _, links, _ in found])
    return pa.table([keys.take(pa.array(row)), pa.array(links), keys.take(pa.array(root))], ["key", "links", "root"])


def _links(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The group in order of cells, and of each vector with links: its row, their number and the row of a linked root."""
    group = group.sort_by([(name, "ascending") for name in ("label", "cell", "one", "two", "key")])
    x = matrix(group["vector"])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label, cell, one, two, part = (group[name].to_numpy() for name in ("label", "cell", "one", "two", "part"))
    cells, copies = np.stack(group["cells"].to_numpy()), group["copies"].to_numpy()
    new = np.ones(len(x) + 1, bool)
    new[1:-1] = (np.diff(cell) != 0) | (label[1:] != label[:-1]) | (np.diff(one) != 0) | (np.diff(two) != 0)
    edges = np.flatnonzero(new)
    rows, links, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = slice(begin, end)
        near = np.triu(x[own] @ x[own].T >= COSINE, 1)
        if one[begin] != two[begin]:
            near &= part[own][:, None] != part[own]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        a, b = a + begin, b + begin
        # Two vectors may share several cells; the link counts in the smallest of them.
        shared = np.where(cells[a] == cells[b], cells[a], np.iinfo(np.int64).max).min(axis=1)
        a, b = a[shared == cell[begin]] - begin, b[shared == cell[begin]] - begin
        a, b = np.append(a, b), np.append(b, a)
        count = np.bincount(a, copies[own][b], end - begin).astype(np.int64)
        root = np.arange(end - begin)
        while True:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            least = least[least]
            if (least == root).all():
                break
            root = least
        some = np.flatnonzero(count)
        rows.append(some + begin), links.append(count[some]), roots.append(root[some] + begin)
    return group, np.concatenate(rows), np.concatenate(links), np.concatenate(roots)
