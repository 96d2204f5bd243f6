"""Shards of nearly equal size, by sampled splitters.

Rows carry a bigint range key (a hash of the content, say) and a size.  A sample of
keys, drawn in proportion to size, gives quantile boundaries that cut the key space
into many more ranges than shards.  Every range is then measured exactly.  Overfull
ranges are subdivided, and the resulting pieces are packed into shards, largest first.

All steps are SQL expressions.  The session only sees the sample, whose expected size
is ``SAMPLED`` keys per range, and one row per piece.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourlake.llm.frames import free_name

RANGES_PER_SHARD = 64
SAMPLED = 8


def split_by_size(
    df: DataFrame, key: str, size: str, row_id: str, shards: int, ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its row number there, from 0 without gaps).

    Rows with equal keys share a shard, unless they alone outweigh a fair share;
    then they are spread by ``row_id``.  Null keys are one key and null sizes are 0.  Input columns named
    ``shard`` or ``slot`` are replaced.  The result depends on the rows alone, not on
    their order or partitions; identical rows may swap slots.
    """
    ranges = shards * ranges_per_shard
    weight = F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    at = F.coalesce(F.col(key), F.lit(0)).cast("bigint")
    total = df.agg(F.sum(weight)).first()[0] or 0
    bounds = _splitters(df, at, weight, F.col(row_id), total, ranges)
    place = _count_up_to(bounds, at)
    measured = (
        df.groupBy(place.alias("range"))
        .agg(F.sum(weight).alias("size"), (F.min(at) == F.max(at)).alias("single"))
        .collect()
    )
    fair = total / ranges
    cuts, by_row = [1] * (len(bounds) + 1), [False] * (len(bounds) + 1)
    for r in measured:
        by_row[r.range] = r.single
        if r.size > (total / shards if r.single else 2 * fair):
            cuts[r.range] = -int(-r.size // fair)
    first = [0]
    for n in cuts:
        first.append(first[-1] + n)
    salted = F.xxhash64(F.when(_at(by_row, place), F.xxhash64(F.col(row_id))).otherwise(at), F.lit("piece"))
    piece = _at(first, place) + F.pmod(salted, _at(cuts, place))
    pieces = df.groupBy(piece.alias("piece")).agg(F.sum(weight).alias("size"), F.count("*").alias("rows")).collect()
    shard_of, offset = _pack(pieces, first[-1], shards)
    name = free_name(df, "piece")
    order = Window.partitionBy(name).orderBy(at, F.col(row_id), F.col(size))
    return (
        df.withColumn(name, piece)
        .withColumns({
            "shard": _at(shard_of, F.col(name)).cast("int"),
            "slot": _at(offset, F.col(name)) + F.row_number().over(order) - 1,
        })
        .drop(name)
    )


def _splitters(df: DataFrame, at: Column, weight: Column, row_id: Column, total: int, ranges: int) -> list[int]:
    """Sorted keys at which ranges begin; a key that fills several quantiles gets a range of its own."""
    step = total / (ranges * SAMPLED) or 1
    # A number from 0 to 1 that depends on the row alone.
    chance = F.pmod(F.xxhash64(at, row_id, F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    drawn = (
        df.where(chance < weight / F.lit(float(step)))
        .groupBy(at.alias("key"))
        .agg(F.sum(F.greatest(weight / F.lit(float(step)), F.lit(1.0))).alias("hits"))
        .orderBy("key")
        .collect()
    )
    bounds, passed, every = set(), 0.0, sum(r.hits for r in drawn) / ranges
    for r in drawn:
        before, passed = int(passed / every), passed + r.hits
        crossed = int(passed / every) - before
        if crossed:
            bounds.add(r.key)
        if crossed > 1 and r.key < (1 << 63) - 1:
            bounds.add(r.key + 1)
    return sorted(bounds)


def _pack(pieces: list, count: int, shards: int) -> tuple[list[int], list[int]]:
    """Shard of each piece, and the rows that precede it there."""
    shard_of, offset, rows = [0] * count, [0] * count, [0] * shards
    room = [(0, shard) for shard in range(shards)]
    for p in sorted(pieces, key=lambda p: (-p["size"], p.piece)):
        filled, shard = heapq.heappop(room)
        shard_of[p.piece], offset[p.piece] = shard, rows[shard]
        rows[shard] += p["rows"]
        heapq.heappush(room, (filled + p["size"], shard))
    return shard_of, offset


def _literal(values: list) -> Column:
    """A constant array, sent as one string."""
    kind = "boolean" if values and isinstance(values[0], bool) else "bigint"
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _at(values: list, place: Column) -> Column:
    return F.get(_literal(values), place.cast("int"))


def _count_up_to(bounds: list[int], value: Column) -> Column:
    """How many of the sorted bounds are not above ``value``: a binary search."""
    if not bounds:
        return F.lit(0) * F.coalesce(value, F.lit(0))
    table = _literal(bounds)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda low, step: F.when(F.get(table, low + step - 1) <= value, low + step).otherwise(low)
    )
