"""Session settings the export relies on.

The event log is 103 columns wide.  With Spark's default
``spark.sql.codegen.maxFields`` of 100, a scan that wide falls back to
row-by-row Parquet reading and loses whole-stage code generation; raising the
limit restores the vectorized reader.  Only limits that are too low are
raised; nothing else in the caller's session is changed.

Tables are written by hour.  By default Spark sorts each task's rows by hour first, which
spills wide rows to disk.  With several files open at a time it needs no sort; a task
with more hours than that sorts the rest.

Rows go to Python in batches of up to 64 MB by default, of which an executor holds several at
a time on both sides, besides its heap.  Long texts need smaller ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MAX_FIELDS_CONF = "spark.sql.codegen.maxFields"
WIDE_ROW_FIELDS = 256
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 48
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def prepare(spark: SparkSession, fields: int = WIDE_ROW_FIELDS) -> SparkSession:
    """Raise the codegen field limit to ``fields``, and the files a task may write at a time, if they are lower.

    Batches for Python are limited to ``BATCH_BYTES`` unless the session has a limit of its own.
    """
    for name, least in ((MAX_FIELDS_CONF, fields), (OPEN_FILES_CONF, OPEN_FILES)):
        current = spark.conf.get(name, None)
        if current is None or int(current) < least:
            spark.conf.set(name, str(least))
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return spark
