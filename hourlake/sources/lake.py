"""Sinks of the output table: whole-hour replacement, capture and file sizing.

Tables are Parquet folders partitioned ``date=YYYY-MM-DD/hour=H`` (the hour not
zero-padded).  Writes use dynamic partition overwrite: only the partitions
present in the written rows are replaced, at job commit, and a job that fails
before leaves every old partition in place.  The commit removes an old partition
and then moves the new one in; if Spark's driver is lost in between, write the
hour again.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.operators.hours import filter_time_window, in_slices
from hourlake.sources.row_blocks import balanced

# Staged extracts are cut into files of at most this many bytes.
STAGED_FILE_BYTES = 150 * 1024 * 1024
# Share of that size aimed at, so that uneven rows leave no small rest.
FILL = 0.9


def partition_path(date: dt.date, hour: int) -> str:
    return f"date={date.isoformat()}/hour={int(hour)}"


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = (S.PART_DATE, S.PART_HOUR),
    balance: bool = True,
    max_records_per_file: int | None = None,
    compression: str | None = None,
) -> None:
    """Replace exactly the partitions present in ``df``; leave all others alone.

    ``balance`` adds a rebalance on the partition columns so adaptive
    execution sizes output files and splits a hot partition across tasks,
    instead of every task writing a small file into every partition.
    """
    out = balanced(df, partition_cols) if balance else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(*partition_cols).parquet(root)


def overwrite_hours(df: DataFrame, root: str, date_col: str = S.PART_DATE, hour_col: str = S.PART_HOUR) -> None:
    """Replace whole hours of a date/hour-partitioned table; idempotent on rerun."""
    renamed = df
    if date_col != S.PART_DATE:
        renamed = renamed.withColumnRenamed(date_col, S.PART_DATE)
    if hour_col != S.PART_HOUR:
        renamed = renamed.withColumnRenamed(hour_col, S.PART_HOUR)
    overwrite_partitions(renamed, root)


def capture_raw(df: DataFrame, root: str, date: dt.date, from_hour: int, to_hour: int) -> None:
    """Copy the untransformed slices of one date and hour range (both ends included).

    Slices keep their staging keys (date, hour and, when present, run), so a
    slice staged twice by different runs is captured as two separate extracts.
    """
    window = filter_time_window(df, date, from_hour, to_hour)
    keys = [k for k in (S.PART_DATE, S.PART_HOUR, S.PART_RUN) if k in df.columns]
    overwrite_partitions(window, root, keys)


# Bytes per value of fixed-width types.
_FIXED_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4, "decimal": 16}


def row_size(df: DataFrame) -> Column:
    """Uncompressed bytes of a row: text and nested values by their UTF-8 (JSON)
    length, other columns by their fixed width.  An upper bound for Parquet."""
    sizes = []
    for f in df.schema.fields:
        name = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        if t in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(name), F.lit(0)))
        elif t.startswith(("map", "array", "struct")):
            sizes.append(F.coalesce(F.octet_length(F.to_json(name)), F.lit(0)))
        else:
            sizes.append(F.lit(_FIXED_WIDTH.get(t.split("(")[0], 8)))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def stored_row_bytes(df: DataFrame) -> float:
    """Average bytes that a row takes in the files ``df`` is read from, over all of them.

    Reads file metadata only.  Rows that come from no Parquet file, or from a join or
    an aggregation, count with their uncompressed size, which makes files smaller.
    """
    try:
        source = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.row_index")
    except AnalysisException:
        return df.agg(F.avg(row_size(df))).first()[0] or 0.0
    files = source.groupBy("file_path").agg(F.max("file_size").alias("bytes"), (F.max("row_index") + 1).alias("rows"))
    return files.agg(F.sum("bytes") / F.sum("rows")).first()[0] or 0.0


def _dealt_over_files(df: DataFrame, partition_cols: Sequence[str], rows_per_file: float) -> DataFrame:
    """Rows with one Spark partition for each file; they are shuffled once, since the list of slices is short enough to broadcast."""
    keys = [F.col(c) for c in partition_cols]
    files = df.groupBy(F.struct(*keys).alias("_slice")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.join(F.broadcast(files), F.struct(*keys).eqNullSafe(F.col("_slice")))
    return dealt.repartition(*keys, F.col("_row") % F.col("_files")).select(*df.columns)


def write_sized(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = (S.PART_DATE, S.PART_HOUR, S.PART_RUN),
    target_bytes: int = STAGED_FILE_BYTES,
) -> int:
    """Write with files capped near ``target_bytes``; rows are unchanged.

    Each partition's rows are dealt evenly over as many files as its size needs,
    and each file is written by one task, so a large partition gets nearly full
    files from several tasks.  Spark caps files by record count, so the cap is
    the target divided by the stored bytes per row.  Files are compressed with zstd,
    so they stay near the target unless the source is packed tighter.  Every file repeats
    its columns' dictionaries, which makes files of a few MB or less larger than planned.
    Returns the cap (0 without rows).
    """
    per_row = stored_row_bytes(df)
    if not per_row:
        overwrite_partitions(df, root, partition_cols)
        return 0
    cap = max(1, math.floor(target_bytes / per_row))
    out = _dealt_over_files(df, partition_cols, cap * FILL)
    overwrite_partitions(out, root, partition_cols, balance=False, max_records_per_file=cap, compression="zstd")
    return cap


def read_written(df: DataFrame, root: str) -> DataFrame:
    """The table that ``df`` was written to, also if ``df`` had no rows and so left no file."""
    return df.sparkSession.read.schema(df.schema).parquet(root)


def clear_hours(table: DataFrame, root: str, slices: Sequence[tuple[dt.date, int]]) -> None:
    """Leave the listed hours of a ``date=/hour=`` table without rows; ``table`` gives its columns.

    Overwriting by partition can't do that, since it replaces only hours with new rows.
    """
    none = table.drop(S.PART_DATE, S.PART_HOUR).where(F.lit(False)).coalesce(1)
    for date, hour in slices:
        none.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{partition_path(date, hour)}")


def read_partitions(spark: SparkSession, root: str, relative_paths: Sequence[str]) -> DataFrame:
    """Read only the named partition folders of a table (partition columns kept).

    Spark then lists just those folders, not the whole table, which matters
    for a table holding years of hours.
    """
    base = root.rstrip("/")
    return spark.read.option("basePath", base).parquet(*[f"{base}/{p}" for p in relative_paths])


def partition_manifest(
    spark: SparkSession, root: str, slices: Sequence[tuple[dt.date, int]] | None = None
) -> DataFrame:
    """Partitions of a date/hour table with their relative path and row count.

    Counting needs only Parquet footers; ``slices`` reads (and lists) only
    those partition folders.
    """
    if slices is None:
        table = spark.read.schema(f"{S.PART_DATE} date, {S.PART_HOUR} int").parquet(root)
    else:
        table = read_partitions(spark, root, [partition_path(d, h) for d, h in slices])
        table = table.where(in_slices(slices, S.PART_DATE, S.PART_HOUR))
    counts = table.groupBy(S.PART_DATE, S.PART_HOUR).agg(F.count(F.lit(1)).alias("rows"))
    path = F.concat(
        F.lit("date="), F.date_format(S.PART_DATE, "yyyy-MM-dd"), F.lit("/hour="), F.col(S.PART_HOUR).cast("string")
    )
    return counts.select(S.PART_DATE, S.PART_HOUR, path.alias("path"), "rows")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Written files with their size and row count (from the file metadata column)."""
    table = spark.read.schema(f"{S.PART_DATE} date").parquet(root)  # also of a table without rows
    return table.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).agg(F.count(F.lit(1)).alias("rows"))
