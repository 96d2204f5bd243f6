"""Continuous export driven by load notices.

Every new job-log row is a notice that rows of a slice were loaded.  Each
micro-batch of notices is appended to the current job-log version and one
export run is made over it; the run's log version becomes the current one.

Exactly once: the run id is derived from the micro-batch id, and a batch
whose complete log version exists (a batch replayed after a failure) is
skipped, so no slice is exported twice for the same notices.

Every run's failed hours and their errors stay beside its log version
(``find_failed_hours``), however long the stream runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourlake.operators import joblog as L
from hourlake.plans.export import ExportOutcome, export_pending, find_log_version


def batch_run_id(stream_name: str, batch_id: int) -> str:
    return "jr_" + hashlib.sha256(f"{stream_name}/{batch_id}".encode()).hexdigest()


class NoticeExporter:
    """``foreachBatch`` handler: fold notices into the log and export.

    ``events`` is either a DataFrame or a function returning one; a function
    is called for every micro-batch, so a path-based table is listed afresh
    and rows loaded after the stream started are seen.
    """

    def __init__(self, spark: SparkSession, events: DataFrame | Callable[[], DataFrame], base_log: DataFrame, *,
                 output_root: str, log_root: str, stream_name: str,
                 now: dt.datetime | None = None, min_rows: int = L.DEFAULT_MIN_ROWS,
                 keep_outcomes: int = 16):
        self.spark = spark
        self.events = events
        self.base_log = base_log
        self.output_root = output_root
        self.log_root = log_root
        self.stream_name = stream_name
        self.now = now
        self.min_rows = min_rows
        # The most recent runs only: what failed in earlier ones is stored beside their log versions.
        self.outcomes: deque[ExportOutcome] = deque(maxlen=keep_outcomes)

    def current_log(self, batch_id: int) -> DataFrame:
        """The log version left by the latest earlier batch, else the base log."""
        for prev in range(batch_id - 1, -1, -1):
            path = find_log_version(self.spark, self.log_root, batch_run_id(self.stream_name, prev))
            if path:
                return self.spark.read.parquet(path)
        return self.base_log

    def __call__(self, notices: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(self.stream_name, batch_id)
        if find_log_version(self.spark, self.log_root, run_id):
            return
        # The run reads the notices several times; keep this (small) batch.
        batch = notices.select(*L.LOG_COLUMNS).persist()
        try:
            merged = self.current_log(batch_id).unionByName(batch)
            events = self.events() if callable(self.events) else self.events
            self.outcomes.append(
                export_pending(self.spark, events, merged, output_root=self.output_root,
                               log_root=self.log_root, run_id=run_id, now=self.now, min_rows=self.min_rows,
                               record_failed=True)
            )
        finally:
            batch.unpersist()


def stream_export_notices(spark: SparkSession, notices_dir: str, exporter: NoticeExporter,
                          checkpoint: str, file_glob: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the notice stream over a folder of job-log Parquet files."""
    reader = spark.readStream.schema(L.LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    notices = reader.parquet(notices_dir)
    writer = notices.writeStream.foreachBatch(exporter).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
