"""Conform staged extract files continuously as runs drop them.

A file-source stream over the staging folder: each micro-batch is conformed
with the same projection as the batch job and appended to the output table,
partitioned by date, hour and run.  The checkpoint records which files were
processed, so a restarted query (or a lost executor) neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourlake import spec as S
from hourlake.operators.conform import PARSED, conform_variant

_KEYS = (S.PART_DATE, S.PART_HOUR, S.PART_RUN)


def stream_conform_staged(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_root: str,
    checkpoint: str,
    variant: str = PARSED,
    layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is there and stops.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # No shuffle: staged files sit in one folder per slice, so every input
    # split belongs to one slice and its task writes one output file; a hot
    # slice is spread over as many tasks as it has splits.
    staged = reader.parquet(source_dir)
    conformed = conform_variant(staged, variant, layout, keep=_KEYS)
    writer = (
        conformed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*_KEYS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_root)
