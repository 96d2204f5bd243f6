"""Small DataFrame helpers shared by the operations of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.sources.workspace import shared_dir


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, or ``wish`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def text_key(text: Column) -> Column:
    """128-bit key of a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def grouped(df: DataFrame, keys: list[str], *values: Column) -> DataFrame:
    """One row per combination of ``keys``, to be joined to the rows of ``df`` again.

    Spark can't split a join at a hot key where one side comes straight from a grouping by the same
    keys.  Grouping by one struct makes it shuffle the few groups once more, and then it can.
    """
    return df.groupBy(F.struct(*keys).alias("key")).agg(*values).select("key.*", "*").drop("key")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
