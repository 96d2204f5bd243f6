"""Upkeep of hour-partitioned tables: summaries kept by hour, and rows erased for good."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.operators.delivery import hourly_delivery
from hourlake.operators.hours import Slice, in_slices, select_hours
from hourlake.plans.export import count_slice_rows
from hourlake.sources.lake import (
    clear_hours,
    overwrite_hours,
    overwrite_partitions,
    partition_manifest,
    partition_path,
    read_partitions,
    read_written,
)
from hourlake.sources.workspace import shared_dir

# Rows to erase in one write; their readers are sent to all tasks.
ERASED_AT_ONCE = 1_000_000


def refresh_delivery(events: DataFrame, root: str, hours: Sequence[Slice] | None = None) -> DataFrame:
    """Write the delivery summary of all hours, or of the listed ones only, and return the table.

    A restated hour replaces its own rows and leaves the files of the others alone; an
    hour that has lost all its events has no rows afterwards.
    """
    summary = hourly_delivery(events if hours is None else select_hours(events, hours))
    renamed = summary.withColumnsRenamed({S.LOG_DATE: S.PART_DATE, S.LOG_HOUR: S.PART_HOUR})
    overwrite_hours(renamed, root)
    if hours:
        left = count_slice_rows(events, hours)
        clear_hours(renamed, root, [s for s in hours if s not in left])
    return read_written(renamed, root).select(
        F.col(S.PART_DATE).alias(S.LOG_DATE), F.col(S.PART_HOUR).alias(S.LOG_HOUR), *summary.columns[2:]
    )


def _batches(rows: dict[Slice, int], most: int) -> list[list[Slice]]:
    """The hours in order, cut into lists of at most ``most`` rows; an hour with more has its own."""
    batches, size = [], most
    for hour in sorted(rows):
        if size + rows[hour] > most:
            batches, size = [*batches, []], 0
        batches[-1].append(hour)
        size += rows[hour]
    return batches


def erase_readers(table: DataFrame, root: str, readers: DataFrame, reader: str = "USERID") -> DataFrame:
    """Erase all rows of the listed ``readers`` from an exported table; erased and kept rows per hour.

    ``table`` is the table at ``root``.  Only hours that hold such rows are rewritten, and the new
    rows are complete before the old ones go.  Rows without a reader stay.  Erasing again changes nothing.

    The table lies by hour already, so its rows aren't shuffled: the readers to erase are sent to
    them, for as many hours at a time as hold ``ERASED_AT_ONCE`` rows of theirs.
    """
    spark, asked = table.sparkSession, readers.select(F.col(reader).alias("asked")).where("asked IS NOT NULL").distinct()
    shared_dir(spark)
    asked = asked.checkpoint()  # the list may come from the table that is about to change
    same, keys = F.col(reader) == F.col("asked"), [S.PART_DATE, S.PART_HOUR]
    hits = table.join(asked, same, "left_semi").groupBy(*keys).agg(F.count("*").alias("erased_rows")).collect()
    before = {(r[0], r[1]): r["rows"] for r in partition_manifest(spark, root).collect()} if hits else {}
    emptied = [(r[0], r[1]) for r in hits if before[r[0], r[1]] == r.erased_rows]
    partly = {(r[0], r[1]): r.erased_rows for r in hits if before[r[0], r[1]] > r.erased_rows}
    for hours in _batches(partly, ERASED_AT_ONCE):
        old = read_partitions(spark, root, [partition_path(*s) for s in hours]).where(in_slices(hours, *keys))
        found = asked.join(old.select(reader), same, "left_semi")
        if sum(partly[s] for s in hours) <= ERASED_AT_ONCE:
            found = F.broadcast(found)
        overwrite_partitions(old.join(found, same, "left_anti"), root, balance=False)
    clear_hours(table, root, emptied)
    erased = spark.createDataFrame([tuple(r) for r in hits], f"{S.PART_DATE} date, {S.PART_HOUR} int, erased_rows bigint")
    kept = spark.read.schema(table.schema).parquet(root).groupBy(*keys).agg(F.count("*").alias("kept_rows"))
    return kept.join(erased, keys, "full").select(
        F.col(S.PART_DATE).alias(S.LOG_DATE), F.col(S.PART_HOUR).alias(S.LOG_HOUR),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("erased_rows", "kept_rows")],
    )


ERASED_READERS_SQL = """
WITH asked AS (SELECT DISTINCT USERID AS u FROM adlog WHERE SERVINGRESTRICTION = 'Restricted data processing' AND USERID IS NOT NULL)
SELECT data_date, data_hour, count(u) AS erased_rows, count(*) - count(u) AS kept_rows
FROM adlog LEFT JOIN asked ON USERID = u GROUP BY ALL
"""
