"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize


def components(links: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    Works on any orderable node type.  Each step points neighbours at the smallest
    node known nearby, so that components shrink to stars in a number of steps that
    grows with the logarithm of their size; the table never outgrows the links.
    Steps are written to the shared checkpoint folder.  Nulls and links from a node
    to itself are ignored.
    """
    a, b = F.col(one), F.col(other)
    edges = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        state = now


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among them and itself."""
    if larger:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
    else:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    if larger:
        # Written first, so that Spark can split the join at a node with very many neighbours.
        least = materialize(least)
    moved = around.join(least, "node")
    if larger:
        # One row per edge at most; the next step removes what is repeated.
        return moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low")).where("high != low")
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high != low").distinct()
