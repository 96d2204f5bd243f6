"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourlake.session import prepare

EVENTS = "adlog"
STAGED = "adlog_staged"
JOB_LOG = "export_job_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; wide tables get a session able to scan them vectorized."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))
