"""Merkle tree over the records of a dataset, to prove that a record is unchanged.

Every record has a digest.  Within a group (say, a language) the digests are ordered, and
every ``FAN`` consecutive nodes become one node until one is left; the groups' last nodes
are joined the same way into the root.

The tree is built in blocks of ``BLOCK`` aligned nodes, a task for each, whose tops are the nodes of
the next tier.  Then each block learns its path to the root: the siblings to hash its top
with.  A record's proof is the siblings in its block and those of the block's path.

The tree is persistent.  A record that is found changed makes a version of its own, which copies only the
record's ancestors and shares all other nodes: first those in the block, then
those on the block's path.  Nothing but digests leaves the tasks that read the records.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from hourlake.llm.frames import materialize

FAN = 8
#: Steps that one task builds, and how many nodes that takes.
STEPS = 4
BLOCK = FAN**STEPS

PATH = "array<struct<place:int,others:array<string>>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256, in lower-case hex, of values written as ``bytes:value``, or ``-`` for null."""

    def written(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf", found: str = "found") -> DataFrame:
    """Per record: ``order``, leaf, subroot, root, proof, copied, found_root.

    ``leaf`` holds a record's digest and ``found`` the digest of the record as it is found
    later; other columns are ignored.  ``subroot`` is the last node of the record's ``group``
    and ``root`` that of all.  ``proof`` is the SHA-256 of the record's siblings on all steps, bottom up and from left to right.
    ``copied`` holds the nodes that the record's version has of its own, bottom up (none if it
    is unchanged), and ``found_root`` the version's root.  Null groups and
    null ids come first; records with equal ids are ordered by digest.
    """
    rows = materialize(
        records.select(F.col(group).alias("part"), F.col(order).alias("id"), F.col(leaf).alias("digest"), F.col(found).alias("found"))
    )
    leaves = _numbered(rows, ["part"], ["id", "digest", "found"])
    tiers = _climb(leaves)
    tops = tiers[-1].select(F.lit(0).alias("part"), F.col("part").alias("id"), "digest")
    upper = _climb(_numbered(tops, ["part"], ["id"]))
    root = upper[-1].select("part", "pos", F.col("digest").alias("root"), F.lit(None).cast(PATH).alias("path"))
    groups = _descend(upper, root.withColumn("subroot", F.lit(None).cast("string")), _nodes, _path_kind(upper[0], "id"))
    paths = groups.select(F.col("id").alias("part"), F.lit(0).cast("bigint").alias("pos"), "root", "path", F.col("digest").alias("subroot"))
    kind = StructType().add("id", leaves.schema["id"].dataType)
    for name in ("leaf", "subroot", "root", "proof"):
        kind = kind.add(name, StringType())
    kind = kind.add("copied", ArrayType(StringType())).add("found_root", StringType())
    return _descend(tiers, paths, _proofs, kind).withColumnRenamed("id", order)


def _numbered(rows: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Add ``pos``, a row's place within its part from 0 on, and ``total``, the rows of the part.

    Rows are sorted by ranges, so a part of any size is spread over tasks; only counts by
    range and part are added up.
    """
    keys = [F.col(c).asc_nulls_first() for c in part + order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = materialize(
        ranges.withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    )
    counts = ranges.groupBy("range", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("range").alias("at"), F.col("part").alias("of"), "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("part")).alias("total"),
    )
    placed = ranges.join(counts, (F.col("range") == F.col("at")) & F.col("part").eqNullSafe(F.col("of")))
    return placed.select(*rows.columns, (F.col("before") + F.col("row") - F.col("first")).alias("pos"), "total")


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the tops of their blocks, and so on until every part has one node."""
    tiers = [nodes]
    kind = StructType().add("part", nodes.schema["part"].dataType)
    kind = kind.add("pos", "long").add("digest", "string").add("total", "long")

    def top(block: pa.Table) -> pa.Table:
        digests, total = _block_of(block)
        found = [block["part"][0].as_py(), block["pos"][0].as_py() // BLOCK, _steps(digests, total)[-1][0], -(-total // BLOCK)]
        return pa.table([pa.array([value], field.type) for value, field in zip(found, _arrow(block, kind))], kind.names)

    while True:
        tops = tiers[-1].select("part", "pos", "digest", "total").groupBy("part", _block()).applyInArrow(top, kind)
        tiers.append(materialize(tops))
        if tiers[-1].where("total > 1").isEmpty():
            return tiers


def _arrow(block: pa.Table, kind: StructType) -> list[pa.Field]:
    types = {"pos": pa.int64(), "total": pa.int64(), "digest": pa.string(), "part": block.schema.field("part").type}
    return [pa.field(name, types[name]) for name in kind.names]


def _block_of(block: pa.Table) -> tuple[list[str], int]:
    """Digests of a block in order, and the number of nodes in its whole part."""
    ordered = block.sort_by("pos")
    return ordered["digest"].to_pylist(), ordered["total"][0].as_py()


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _steps(digests: list[str], total: int) -> list[list[str]]:
    """A block's nodes on each step.  While its part has more than one node, all blocks take the same number of steps."""
    steps = [digests]
    while len(steps) <= STEPS if total > BLOCK else len(steps[-1]) > 1:
        below = steps[-1]
        steps.append([_hash(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return steps


def _siblings(steps: list[list[str]], at: int) -> Iterator[tuple[int, list[str]]]:
    """On each step of a block, a node's place in its run and the run's other nodes."""
    for nodes in steps[:-1]:
        run, place = at - at % FAN, at % FAN
        yield place, nodes[run:at] + nodes[at + 1 : run + FAN]
        at //= FAN


def _descend(tiers: list[DataFrame], paths: DataFrame, last, kind: StructType) -> DataFrame:
    """Hand the paths of the topmost nodes down to the lowest tier, where ``last`` makes rows of ``kind``."""
    for tier in reversed(tiers[:-1]):
        lowest = tier is tiers[0]
        step, made = (last, kind) if lowest else (_nodes, _path_kind(tier))
        below = tier.groupBy("part", _block()).cogroup(paths.groupBy("part", F.col("pos").alias("block")))
        paths = below.applyInArrow(_for_blocks(step, made.names), made)
    return paths


def _for_blocks(step, names: list[str]):
    return lambda block, path: step(block.sort_by("pos"), path, names)


def _path_kind(tier: DataFrame, *more: str) -> StructType:
    kind = StructType().add("part", tier.schema["part"].dataType).add("pos", "long").add("digest", "string")
    for name in more:
        kind = kind.add(name, tier.schema[name].dataType)
    path = tier.select(F.lit(None).cast(PATH).alias("path")).schema["path"].dataType
    return kind.add("root", "string").add("subroot", "string").add("path", path)


def _nodes(block: pa.Table, path: pa.Table, names: list[str]) -> pa.Table:
    """Each node of a block with its path to the root."""
    steps = _steps(*_block_of(block))
    above = path["path"][0].as_py() or []
    own = [
        [{"place": place, "others": others} for place, others in _siblings(steps, i)] + above for i in range(block.num_rows)
    ]
    same = {name: pa.array([path[name][0].as_py()] * block.num_rows, pa.string()) for name in ("root", "subroot")}
    same["path"] = pa.array(own, path.schema.field("path").type)
    return pa.table([same[name] if name in same else block[name] for name in names], names)


def _proofs(block: pa.Table, path: pa.Table, names: list[str]) -> pa.Table:
    """Each record of a block with its proof and, if it was found changed, its version of the tree."""
    steps = _steps(*_block_of(block))
    above = [(step["place"], step["others"]) for step in path["path"][0].as_py() or []]
    root, subroot = path["root"][0].as_py(), path["subroot"][0].as_py()
    ending = "".join("".join(others) for _, others in above)
    rows = []
    for i, (leaf, found) in enumerate(zip(steps[0], block["found"].to_pylist())):
        own = list(_siblings(steps, i))
        proof = _hash(["".join(others) for _, others in own] + [ending])
        copied, node = [], found
        if found != leaf:
            for place, others in own + above:
                node = _hash(others[:place] + [node or ""] + others[place:])
                copied.append(node)
        rows.append((leaf, subroot, root, proof, copied, root if found == leaf else node))
    columns = list(zip(*rows))
    kinds = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string()]
    return pa.table([block["id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)
