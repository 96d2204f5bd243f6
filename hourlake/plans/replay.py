"""Replay: re-run the conform step over captured raw slices.

Used to try a layout change (such as keeping ctmap as text) on real slices
without touching the job log or the production table.  The caller chooses
the destination, so the two variants never overwrite each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourlake import spec as S
from hourlake.operators.conform import PARSED, conform_variant, layout_for
from hourlake.sources.lake import capture_raw, overwrite_partitions, read_written

_KEYS = (S.PART_DATE, S.PART_HOUR, S.PART_RUN)


def replay_slice(spark: SparkSession, src_leaf: str, variant: str = PARSED,
                 layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> DataFrame:
    """Conformed rows of one captured leaf folder (no path keys)."""
    return conform_variant(spark.read.parquet(src_leaf), variant, layout)


def replay(spark: SparkSession, src_root: str, dst_root: str, variant: str = PARSED,
           layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT, captured: DataFrame | None = None) -> DataFrame:
    """Conform every captured slice under ``src_root``, replace its hours in ``dst_root`` and return that table.

    The capture may be laid out ``date=/hour=`` or ``date=/hour=/job_run_id=``;
    the output keeps the same keys.  An unknown variant raises ``ValueError``
    before anything is read.  ``captured`` may give the capture as a table, which has
    a schema also when it holds no rows.
    """
    layout_for(variant, layout)
    captured = spark.read.parquet(src_root) if captured is None else captured
    # Captures laid out by date and hour only, or also by run.
    keys = [k for k in _KEYS if k in captured.columns]
    out = conform_variant(captured, variant, layout, keep=keys)
    # Captured folders hold one slice each: no shuffle is needed.
    overwrite_partitions(out, dst_root, keys, balance=False)
    return read_written(out, dst_root)


def capture_and_replay(spark: SparkSession, staged: DataFrame, capture_root: str, dst_root: str,
                       date: dt.date, from_hour: int, to_hour: int, variant: str = PARSED,
                       layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> DataFrame:
    """Capture a window of raw staged slices, replay it, and return the replayed table."""
    capture_raw(staged, capture_root, date, from_hour, to_hour)
    return replay(spark, capture_root, dst_root, variant, layout, read_written(staged, capture_root))
