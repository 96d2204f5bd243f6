"""The conform step: one projection from a raw extract to the typed layout.

Everything here is a single ``select`` of built-in expressions, so Spark runs
it as a narrow, shuffle-free stage fused with the scan and the write.  Rows are
never filtered, deduplicated or reordered: one row in, one row out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from hourlake import spec as S
from hourlake.functions import (
    format_event_time,
    parse_json_list,
    parse_json_multimap,
    to_bigint,
    to_double,
    to_int,
)


class MissingColumnsError(ValueError):
    """The extract lacks declared columns; the message names them."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("extract lacks declared columns: " + ", ".join(self.missing))


# Variants of the conform step, by name.
PARSED = "parsed"
RAW_CTMAP = "raw_ctmap"
VARIANTS = (PARSED, RAW_CTMAP)


def _field_index(df: DataFrame) -> dict[str, StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def check_extract_columns(
    spark: SparkSession, df: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT
) -> DataFrame:
    """One row per declared column: position, output spelling, found, input type.

    Built from the extract's schema only; no data is read.
    """
    fields = _field_index(df)
    rows = []
    for pos, c in enumerate(layout, start=1):
        f = fields.get(c.name.lower())
        rows.append((pos, c.name, f is not None, f.dataType.simpleString() if f else None))
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column", StringType(), False),
            StructField("found", BooleanType(), False),
            StructField("input_type", StringType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


def require_columns(df: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> dict[str, StructField]:
    """Resolve every declared column ignoring case, or fail naming the missing ones."""
    fields = _field_index(df)
    missing = [c.name for c in layout if c.name.lower() not in fields]
    if missing:
        raise MissingColumnsError(missing)
    return fields


def _keep(df: DataFrame, keep: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keep]


def project_extract(
    df: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """The raw extract: the declared columns in order, under their source names.

    Event time is rendered as text; every other column keeps its value and
    type.  ``keep`` names extra columns (such as the slice keys) to carry along
    after the declared ones.
    """
    fields = require_columns(df, layout)
    cols = []
    for c in layout:
        f = fields[c.name.lower()]
        expr = F.col(f.name)
        if c.kind == S.TIME:
            expr = format_event_time(expr, f.dataType)
        cols.append(expr.alias(c.source))
    return df.select(*cols, *_keep(df, keep))


def conform_column(c: S.ColumnSpec, f: StructField) -> Column:
    """The conformed value of one declared column."""
    src = F.col(f.name)
    if c.kind == S.PASS:
        expr = src
    elif c.kind == S.TIME:
        expr = format_event_time(src, f.dataType)
    elif c.kind == S.BIGINT:
        expr = to_bigint(src, f.dataType)
    elif c.kind == S.INT:
        expr = to_int(src, f.dataType)
    elif c.kind == S.DOUBLE:
        expr = to_double(src, f.dataType)
    elif c.kind == S.JSON_LIST:
        expr = parse_json_list(src)
    elif c.kind == S.JSON_MAP:
        expr = parse_json_multimap(src)
    else:
        raise ValueError(f"unknown conversion {c.kind!r}")
    return expr.alias(c.name)


def conform(
    df: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """The typed layout: casts, time text and JSON parsing, exact spelling and order.

    Extra input columns are dropped unless named in ``keep``; a missing
    declared column raises :class:`MissingColumnsError`.
    """
    fields = require_columns(df, layout)
    cols = [conform_column(c, fields[c.name.lower()]) for c in layout]
    return df.select(*cols, *_keep(df, keep))


def layout_for(variant: str, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> S.LayoutSpec:
    """The layout of a named conform variant; ``raw_ctmap`` keeps ctmap as text."""
    if variant == PARSED:
        return layout
    if variant == RAW_CTMAP:
        return layout.with_kind("ctmap", S.PASS)
    raise ValueError(f"invalid conform variant {variant!r}; expected one of {VARIANTS}")


def conform_variant(
    df: DataFrame,
    variant: str = PARSED,
    layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The conform step of a named variant (see :func:`layout_for`)."""
    return conform(df, layout_for(variant, layout), keep)
