"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a budget of words.  Complete epochs come first: as often as the whole
source fits, every document is taken.  For what is left of the budget, documents get
the exponential key -ln(u) / weight (Efraimidis and Spirakis), are put in order of
their keys, and are taken while the running sum of their sizes is within the budget;
the last one is taken in part, so that the budget is met exactly.

``u`` is a hash of the document's id and text size, so reruns agree.  The order is split
into ``SLICES`` slices per source by key, whose sums are added up first; no source is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourlake.llm.frames import free_name, materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is read more often than this.
EPOCHS = 3
SLICES = 1024


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    Sources share the sum of all sizes by weight.  A target stops at ``epochs`` times
    its source's size, and what is over is shared by the others, again by weight,
    until no target is above.  Null is a source of its own and comes last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    table = (
        sizes.groupBy(F.col(source).alias("source"))
        .agg(F.sum(size).alias("source_size"))
        .withColumns({"weight": pick, "limit": F.lit(epochs) * F.col("source_size")})
    )
    # Sources reach their limits in order of limit / weight.  Each row sees what is
    # left for it and those behind it; the first that can hold its share ends the filling.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    table = table.withColumns({
        "level": (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        / F.sum("weight").over(rest),
    })
    fits = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))
    return table.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame, size: str, quality: str, source: str = "source", doc_id: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words taken of the document, repeats counted).

    ``size`` and ``quality`` name columns of ``docs``: the words of a document and its
    weight in the sampling (null or not above 0: as 1).  A source without words has
    target 0.  Input columns of the added names are replaced.  Repeated rows are
    documents of their own.
    """
    targets = source_targets(docs, source, size, weights, epochs)
    own, near, part = free_name(docs, "mix"), free_name(docs, "key"), free_name(docs, "slice")
    plan = targets.select(F.col("source").alias(own), F.struct("source_size", "target").alias(own + "_plan"))
    found = F.col(own + "_plan")
    weight = F.when(F.col(quality) > 0, F.col(quality)).otherwise(1.0).cast("double")
    chance = (F.pmod(F.xxhash64(doc_id, size, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (
        docs.join(plan, F.col(source).eqNullSafe(F.col(own)), "left")
        .withColumns({"source_size": found["source_size"], "target": found["target"]})
        .drop(own, own + "_plan")
        .withColumn(near, -F.log(chance) / weight)
        # Grows with the key, and spreads keys of weight 1 evenly.
        .withColumn(part, F.floor((1 - F.exp(-F.col(near))) * SLICES))
    )
    slices = keyed.groupBy(source, part).agg(F.sum(size).alias("words"))
    earlier = Window.partitionBy(source).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col(source).alias(own), F.col(part).alias(own + "_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias(own + "_before"),
    )
    within = Window.partitionBy(source, part).orderBy(near, doc_id, size).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col(own + "_before") + F.coalesce(F.sum(size).over(within), F.lit(0))
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - whole * F.col("source_size")
    taken = whole * F.col(size) + F.greatest(F.lit(0), F.least(F.col(size), left - before))
    same = F.col(source).eqNullSafe(F.col(own)) & (F.col(part) == F.col(own + "_part"))
    return (
        keyed.join(slices, same)
        .withColumn("taken", taken.cast("bigint"))
        .drop(own, own + "_part", own + "_before", near, part)
    )


def repeat_taken(mixed: DataFrame, size: str) -> DataFrame:
    """One row for each time a document is taken, a last part rounded up to the whole document."""
    times = F.when(F.col(size) > 0, F.ceil(F.col("taken") / F.col(size))).otherwise(0).cast("int")
    again = free_name(mixed, "again")
    return mixed.withColumn(again, F.explode(F.array_repeat(F.lit(0), times))).drop(again)
