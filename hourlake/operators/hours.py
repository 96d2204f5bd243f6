"""Hour slices: selecting, windowing and ordering (date, hour) work lists.

A slice list is small by construction: at most 24 distinct slices per date,
so a log spanning ten years has under 90,000.  That bound is what allows the
helpers here to collect a distinct slice list and turn it into a predicate,
which is one SQL expression however long the list is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.functions import slice_start

Slice = tuple[dt.date, int]


def slice_keys(hours: DataFrame, date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> DataFrame:
    """Distinct (date, hour) pairs of a work list, renamed to the log's key names.

    The ``distinct`` is what bounds the list (24 per date).
    """
    return hours.select(
        F.col(date_col).alias(S.LOG_DATE), F.col(hour_col).alias(S.LOG_HOUR)
    ).distinct()


def collect_slices(
    hours: DataFrame | Iterable[Slice],
    date_col: str = S.LOG_DATE,
    hour_col: str = S.LOG_HOUR,
) -> list[Slice]:
    """The distinct slices of a work list, oldest first."""
    if isinstance(hours, DataFrame):
        rows = slice_keys(hours, date_col, hour_col).collect()
        pairs = {(r[0], r[1]) for r in rows}
    else:
        pairs = set(hours)
    return sorted(p for p in pairs if p[0] is not None and p[1] is not None)


def in_slices(slices: Sequence[Slice], date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> Column:
    """Membership test of (date, hour); prunes partitions on a partitioned table."""
    if not slices:
        return F.lit(False)
    dates = ", ".join(f"DATE'{d}'" for d in sorted({d for d, _ in slices}))
    epoch = dt.date(1970, 1, 1)
    numbers = ", ".join(f"{(d - epoch).days * 1000 + h}L" for d, h in slices)
    # The date test alone is pushed to the Parquet reader; the slice number is exact.
    return F.expr(f"`{date_col}` IN ({dates}) AND unix_date(`{date_col}`) * 1000L + `{hour_col}` IN ({numbers})")


def filter_hour(df: DataFrame, date: dt.date, hour: int, date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> DataFrame:
    """One slice, by its partition columns (not by event time)."""
    return df.where((F.col(date_col) == F.lit(date)) & (F.col(hour_col) == F.lit(hour)))


def filter_time_window(
    df: DataFrame,
    date: dt.date,
    from_hour: int,
    to_hour: int,
    date_col: str = S.PART_DATE,
    hour_col: str = S.PART_HOUR,
) -> DataFrame:
    """Slices of one date whose hour lies in ``[from_hour, to_hour]``, both ends included."""
    return df.where(
        (F.col(date_col) == F.lit(date)) & F.col(hour_col).between(from_hour, to_hour)
    )


def select_hours(
    events: DataFrame,
    hours: DataFrame | Iterable[Slice],
    date_col: str = S.LOG_DATE,
    hour_col: str = S.LOG_HOUR,
    hours_date_col: str = S.LOG_DATE,
    hours_hour_col: str = S.LOG_HOUR,
) -> DataFrame:
    """Events of the listed slices; a slice listed twice never duplicates rows.

    The (bounded) slice list becomes a predicate, so the event scan is pruned by
    partition or Parquet statistics and no join or shuffle is needed.
    """
    return events.where(in_slices(collect_slices(hours, hours_date_col, hours_hour_col), date_col, hour_col))


def order_hours(hours: DataFrame, date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> DataFrame:
    """Distinct slices with ``position`` 1, 2, ... oldest first (hour compared as a number).

    The global window runs in one task; the input is a distinct slice list,
    bounded at 24 rows per date.
    """
    keys = hours.select(date_col, hour_col).distinct()
    w = Window.orderBy(F.col(date_col), F.col(hour_col).cast("int"))
    return keys.withColumn("position", F.row_number().over(w))


def with_slice_start(df: DataFrame, date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> DataFrame:
    return df.withColumn("slice_start", slice_start(F.col(date_col), F.col(hour_col)))


def slice_start_times(log: DataFrame) -> DataFrame:
    """Each distinct logged slice with its zoneless start timestamp."""
    return with_slice_start(log.select(S.LOG_DATE, S.LOG_HOUR).distinct())
