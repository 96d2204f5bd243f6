"""Data-quality reports over the warehouse log and the staging area.

These measure what the conform step silently changes (casts that overflow,
JSON that does not parse), how late rows arrive, and which rows repeat.  All
are single-pass aggregations with partial (map-side) aggregation, so a hot
slice or key is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.functions import (
    epoch_micros,
    lost_in_parsing,
    parse_json_list,
    parse_json_multimap,
    seconds_between,
    slice_start,
    to_bigint,
    to_double,
    to_int,
)
from hourlake.operators.conform import conform_column, require_columns

_c = F.col
_KEYS = [S.LOG_DATE, S.LOG_HOUR]
# Types of which two values are equal exactly if their texts are.
_EXACT_TEXT = {"string", "binary", "boolean", "tinyint", "smallint", "int", "bigint", "decimal", "date", "timestamp_ntz"}


def _per_slice_losses(events: DataFrame, flags: dict[str, object]) -> DataFrame:
    """Count flagged rows per slice and column; keep counts above zero."""
    per_slice = events.groupBy(*_KEYS).agg(
        *[F.count_if(cond).alias(name) for name, cond in flags.items()]
    )
    long = per_slice.unpivot(_KEYS, list(flags), "column", "lost")
    return long.where(_c("lost") > 0)


def cast_losses(events: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> DataFrame:
    """Per slice and integer column: non-null inputs that become null when cast."""
    fields = require_columns(events, layout)
    flags = {}
    for c in layout.of_kind(S.BIGINT, S.INT):
        f = fields[c.name.lower()]
        cast = to_bigint if c.kind == S.BIGINT else to_int
        flags[c.name] = _c(f.name).isNotNull() & cast(_c(f.name), f.dataType).isNull()
    return _per_slice_losses(events, flags)


def json_parse_losses(events: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> DataFrame:
    """Per slice and JSON column: text present but lost when parsed (empty text included)."""
    fields = require_columns(events, layout)
    flags = {}
    for c in layout.of_kind(S.JSON_LIST, S.JSON_MAP):
        src = _c(fields[c.name.lower()].name)
        parsed = parse_json_list(src) if c.kind == S.JSON_LIST else parse_json_multimap(src)
        flags[c.name] = lost_in_parsing(src, parsed)
    return _per_slice_losses(events, flags)


def late_event_report(events: DataFrame, time_col: str = "TIME") -> DataFrame:
    """Per slice: rows, rows timed before or after the slice, null times, worst lateness."""
    start = slice_start(_c(S.LOG_DATE), _c(S.LOG_HOUR))
    end = F.timestamp_add("HOUR", F.lit(1), start)
    t = _c(time_col)
    agg = events.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t < start).alias("late_rows"),
        F.count_if(t >= end).alias("after_rows"),
        F.count_if(t.isNull()).alias("null_time_rows"),
        F.min(t).alias("__earliest"),
    )
    late_secs = seconds_between(_c("__earliest"), slice_start(_c(S.LOG_DATE), _c(S.LOG_HOUR)))
    return agg.select(
        *_KEYS,
        "rows",
        "late_rows",
        "after_rows",
        "null_time_rows",
        F.when(_c("late_rows") > 0, late_secs).alias("max_late_seconds"),
    )


def time_usec_mismatch(events: DataFrame, time_col: str = "TIME", usec_col: str = "TIMEUSEC2") -> DataFrame:
    """Rows whose microsecond column disagrees with the event time read as UTC."""
    micros = epoch_micros(_c(time_col))
    usec = _c(usec_col)
    cast = to_bigint(usec, events.schema[usec_col].dataType)
    return events.where(_c(time_col).isNotNull() & usec.isNotNull() & (usec != micros)).select(
        "KEYPART",
        *_KEYS,
        time_col,
        cast.alias("TimeUsec2"),
        F.try_subtract(cast, micros).alias("diff_us"),
    )


def duplicate_rows(
    events: DataFrame,
    report_cols: tuple[str, ...] = ("KEYPART", S.LOG_DATE, S.LOG_HOUR, "TIME"),
) -> DataFrame:
    """Rows occurring more than once, equal in every column (nulls equal), with their count.

    A row is counted by the SHA-256 digest of its values, each written with its length, so that
    different rows never have the same text.  Only the digest and the reported columns cross the
    network, not the wide rows, and a group of copies, however large, collapses before that.
    Values whose text doesn't tell exactly which of them are equal (floats, zoned times, nested ones) are compared themselves.
    """
    kinds = {f.name: f.dataType.simpleString().split("(")[0] for f in events.schema.fields}
    written = [_c(f"`{c}`").cast("string") for c, kind in kinds.items() if kind in _EXACT_TEXT]
    values = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *values), 256))
    others = [_c(f"`{c}`").alias(f"__{n}") for n, (c, kind) in enumerate(kinds.items()) if kind not in _EXACT_TEXT]
    rows = events.select(*report_cols, digest.alias("__digest"), *others)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(_c("copies") > 1).select(*report_cols, "copies")


def ctmap_key_inventory(events: DataFrame, text_col: str = "CTMAP") -> DataFrame:
    """Per targeting key (exact case): rows having it, and rows where it maps to null."""
    m = parse_json_multimap(_c(text_col))
    per_key = F.transform(
        F.array_distinct(F.map_keys(m)),
        lambda k: F.struct(
            k.alias("key"),
            F.exists(F.map_entries(m), lambda e: (e["key"] == k) & e["value"].isNull()).alias("has_null"),
        ),
    )
    exploded = events.select(F.explode(per_key).alias("e")).select("e.key", "e.has_null")
    return exploded.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_c("has_null")).alias("null_lists")
    )


def ctmap_variant_diff(staged: DataFrame) -> DataFrame:
    """Staged rows whose ctmap text is present but parses to null (the two variants differ)."""
    fields = require_columns(staged, S.LayoutSpec((S.AD_REQUEST_LAYOUT.column("ctmap"), S.AD_REQUEST_LAYOUT.column("KeyPart"))))
    text = _c(fields["ctmap"].name)
    return staged.where(lost_in_parsing(text, parse_json_multimap(text))).select(
        _c(fields["keypart"].name).alias("KeyPart"),
        S.PART_DATE,
        S.PART_HOUR,
        S.PART_RUN,
        text.alias("ctmap_text"),
    )


def stale_staged_runs(staged: DataFrame) -> DataFrame:
    """Staged slices held by two or more runs; the export never cleans these up."""
    return (
        staged.groupBy(S.PART_DATE, S.PART_HOUR)
        .agg(
            F.count_distinct(S.PART_RUN).cast("int").alias("runs"),
            F.count(F.lit(1)).alias("staged_rows"),
        )
        .where(_c("runs") >= 2)
    )


def typed_columns(events: DataFrame, kinds: tuple[str, ...], layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT, key_col: str = "KEYPART") -> DataFrame:
    """KEYPART and the declared columns of the given kinds, converted, in layout order."""
    fields = require_columns(events, layout)
    cols = [conform_column(c, fields[c.name.lower()]) for c in layout if c.kind in kinds]
    return events.select(_c(key_col), *cols)


def revenue_columns(events: DataFrame) -> DataFrame:
    """Revenue as a double; the other money columns keep their decimal type."""
    fields = require_columns(events)
    rev = fields["revenue"]
    return events.select(
        "KEYPART",
        to_double(_c(rev.name), rev.dataType).alias("revenue"),
        _c(fields["estimatedbackfillrevenue"].name).alias("EstimatedBackfillRevenue"),
        _c(fields["sellerreserveprice"].name).alias("SELLERRESERVEPRICE"),
    )
