"""The export run: claim waiting slices, conform their events, replace their hours.

One run is a handful of Spark jobs regardless of how many slices it exports:

1. claim the waiting log rows and list the run's slices and the blocked ones
   (one aggregation over the log; the slice list is bounded at 24 per date);
2. count events per runnable slice (reads only the two key columns), so that
   slices without events are released instead of being marked done;
3. conform and write all runnable slices in one job, rebalanced by slice so
   adaptive execution sizes files and splits hot hours; if that job fails,
   the slices are retried in halves until each failing slice is isolated,
   released and reported while the others complete;
4. write the next job-log version to a new location (the old one is never
   edited), computed in one projection over the input log from the slice
   lists the run holds, and read the written partitions' row counts back
   from Parquet footers for the manifest.

Transitions give no mutual exclusion: one writer per log version is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.operators import joblog as L
from hourlake.operators.conform import PARSED, conform_variant, layout_for, project_extract, require_columns
from hourlake.operators.hours import Slice, in_slices, select_hours
from hourlake.sources.lake import (
    STAGED_FILE_BYTES,
    capture_raw,
    overwrite_partitions,
    partition_manifest,
    read_written,
)
from hourlake.sources.row_blocks import balanced
from hourlake.sources.staging import read_staging_area, stage_extract

log = logging.getLogger(__name__)

# Write jobs that run at the same time while failing slices are isolated.
WRITERS = 4

FAILED_SCHEMA = f"{S.LOG_DATE} date, {S.LOG_HOUR} int, error string"

RowCheck = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CaptureWindow:
    """Raw slices of one date and hour range (both ends included) to copy aside
    during an export, for later replay."""

    root: str
    date: dt.date
    from_hour: int
    to_hour: int


@dataclass
class ExportOutcome:
    """What one export run did."""

    run_id: str
    now: dt.datetime
    output_root: str
    log_path: str
    log: DataFrame
    exported: list[Slice] = field(default_factory=list)
    blocked: list[Slice] = field(default_factory=list)
    empty: list[Slice] = field(default_factory=list)
    failed: list[Slice] = field(default_factory=list)
    errors: dict[Slice, str] = field(default_factory=dict)
    manifest: DataFrame | None = None

    @property
    def released(self) -> list[Slice]:
        return sorted(set(self.blocked) | set(self.empty) | set(self.failed))


def log_version_path(log_root: str, run_id: str) -> str:
    """Folder of the log version a run writes."""
    return f"{log_root.rstrip('/')}/run={run_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for a missing file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _attempts(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """The complete attempt at writing ``path``, if there is one, and the folder for a new attempt.

    Spark marks a complete table with a ``_SUCCESS`` file.  What a lost run left
    half-written has none: it is neither read nor removed.
    """
    complete, folder, number = None, path, 1
    while _exists(spark, folder):
        if _exists(spark, f"{folder}/_SUCCESS"):
            complete = folder
        number += 1
        folder = f"{path}.{number}"
    return complete, folder


def find_log_version(spark: SparkSession, log_root: str, run_id: str) -> str | None:
    """Folder of the complete log version that a run left, or None."""
    return _attempts(spark, log_version_path(log_root, run_id))[0]


def find_claimed_log(spark: SparkSession, log_root: str, run_id: str) -> str | None:
    """Folder of the log as a run claimed its slices, or None if it found none."""
    return _attempts(spark, log_version_path(log_root, run_id) + ".claimed")[0]


def find_started_log(spark: SparkSession, log_root: str, run_id: str) -> str | None:
    """Folder of the log as a run wrote it before its first event row, or None; a stopped run resumes from it."""
    return _attempts(spark, log_version_path(log_root, run_id) + ".started")[0]


def find_failed_hours(spark: SparkSession, log_root: str, run_id: str) -> str | None:
    """Folder of the hours that failed in a run, with their errors, or None if the run didn't record them."""
    return _attempts(spark, log_version_path(log_root, run_id) + ".failed")[0]


def write_log_version(log_df: DataFrame, log_root: str, run_id: str) -> str:
    """Write a run's closing log version; a complete one is never overwritten."""
    complete, folder = _attempts(log_df.sparkSession, log_version_path(log_root, run_id))
    if complete:
        raise FileExistsError(f"run {run_id} has already closed its log version: {complete}")
    log_df.write.parquet(folder)
    return folder


def plan_run(claimed: DataFrame, run_id: str, resume: bool = False) -> tuple[list[Slice], list[Slice]]:
    """The run's slices and, among them, those blocked by a running export.

    One aggregation over the log; ``resume`` lets a stopped run take over the
    slices its own stuck rows block and leaves out those it completed.
    """
    blocking, own = L.is_blocking(), L.owned_by(run_id)
    if resume:
        blocking, own = blocking & ~own, L.unfinished_by(run_id)
    per_slice = (
        claimed.where(own | blocking)
        .groupBy(S.LOG_DATE, S.LOG_HOUR)
        .agg(F.max(own).alias("mine"), F.max(blocking).alias("blocked"))
        .where(F.col("mine"))
        .collect()
    )
    mine = sorted((r[0], r[1]) for r in per_slice)
    blocked = sorted((r[0], r[1]) for r in per_slice if r["blocked"])
    return mine, blocked


def count_slice_rows(events: DataFrame, slices: Sequence[Slice]) -> dict[Slice, int]:
    """Event rows per listed slice (only the two key columns are read)."""
    if not slices:
        return {}
    rows = (
        select_hours(events, slices)
        .groupBy(S.LOG_DATE, S.LOG_HOUR)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {(r[0], r[1]): r["n"] for r in rows}


def write_conformed(
    events: DataFrame,
    output_root: str,
    layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT,
    variant: str = PARSED,
    row_check: RowCheck | None = None,
    balance: bool = True,
) -> DataFrame:
    """Conform event rows, replace their hours in the output table and return that table.

    With ``balance`` the raw rows are rebalanced by slice first: adaptive
    execution sizes each hour's files and splits a hot hour over several
    tasks, and the parsing runs after that shuffle on all cores whatever the
    input's split count.  A source already stored by hour (each split inside
    one hour) can skip that shuffle: rows are then only sorted by slice within
    each task, so every task writes one file per hour it holds.
    """
    if balance:
        used = {c.name.lower() for c in layout} | {S.LOG_DATE.lower(), S.LOG_HOUR.lower()}
        rows = balanced(events.select(*[c for c in events.columns if c.lower() in used]), (S.LOG_DATE, S.LOG_HOUR))
    else:
        rows = events.sortWithinPartitions(S.LOG_DATE, S.LOG_HOUR)
    out = _output_rows(rows, layout, variant, row_check)
    overwrite_partitions(out, output_root, balance=False)
    return read_written(out, output_root)


def _output_rows(events: DataFrame, layout: S.LayoutSpec, variant: str, row_check: RowCheck | None) -> DataFrame:
    """Conformed and checked rows with the output table's keys."""
    out = conform_variant(events, variant, layout, keep=(S.LOG_DATE, S.LOG_HOUR))
    out = out.withColumnsRenamed({S.LOG_DATE: S.PART_DATE, S.LOG_HOUR: S.PART_HOUR})
    return row_check(out) if row_check else out


def _capture(source: DataFrame, slices: Sequence[Slice], run_id: str, layout: S.LayoutSpec,
             window: CaptureWindow) -> None:
    inside = [s for s in slices if s[0] == window.date and window.from_hour <= s[1] <= window.to_hour]
    if not inside:
        return
    try:
        raw = project_extract(select_hours(source, inside), layout, keep=(S.LOG_DATE, S.LOG_HOUR))
        raw = raw.withColumnsRenamed({S.LOG_DATE: S.PART_DATE, S.LOG_HOUR: S.PART_HOUR})
        capture_raw(raw.withColumn(S.PART_RUN, F.lit(run_id)), window.root, window.date,
                    window.from_hour, window.to_hour)
    except Exception as exc:  # the capture is a side copy; the export goes on
        log.warning("capture of %s failed: %s", inside, exc)


def write_isolated(
    write: Callable[[Sequence[Slice]], None],
    slices: Sequence[Slice],
    errors: dict[Slice, str],
) -> tuple[list[Slice], list[Slice]]:
    """Write all slices at once; on failure split in halves until failures are isolated.

    A failed write commits nothing, so the previous content of those hours
    stays.  ``k`` failing slices among ``n`` cost about ``2 k log2(n)`` write
    jobs, of which ``WRITERS`` run at a time.  Returns (written, failed).
    """

    def attempt(batch: Sequence[Slice]) -> Exception | None:
        try:
            write(batch)
        except Exception as exc:  # a failed Spark job: isolate the slices responsible
            return exc
        return None

    written: list[Slice] = []
    failed: list[Slice] = []
    batches = [list(slices)] if slices else []
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        while batches:
            halves = []
            for batch, exc in zip(batches, pool.map(attempt, batches)):
                if exc is None:
                    written += batch
                elif len(batch) > 1:
                    mid = len(batch) // 2
                    halves += [batch[:mid], batch[mid:]]
                else:
                    errors[batch[0]] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
                    log.warning("export of slice %s failed: %s", batch[0], errors[batch[0]])
                    failed += batch
            batches = halves
    return sorted(written), sorted(failed)


def export_pending(
    spark: SparkSession,
    events: DataFrame,
    job_log: DataFrame,
    *,
    output_root: str,
    log_root: str,
    run_id: str,
    now: dt.datetime | None = None,
    min_rows: int = L.DEFAULT_MIN_ROWS,
    layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT,
    variant: str = PARSED,
    stage_root: str | None = None,
    row_check: RowCheck | None = None,
    resume: bool = False,
    batch_slices: int | None = None,
    capture: CaptureWindow | None = None,
    stage_file_bytes: int = STAGED_FILE_BYTES,
    balance: bool = True,
    record_failed: bool = False,
) -> ExportOutcome:
    """Export every waiting slice and return the new job log.

    ``now`` is fixed once for the whole run.  ``stage_root`` also unloads the
    raw extract of each exported slice under this run's id (files capped near
    ``stage_file_bytes``) and conforms from that copy.  ``row_check``
    validates rows before they are written (an error it raises fails the
    slice; a slice of which it leaves no row is released as empty, and the
    table keeps what it held).  ``resume`` restarts a stopped run under its own id: it finishes the
    slices the run still owns in ``job_log`` and claims no new ones.
    ``batch_slices`` bounds how many slices one write job covers.
    ``capture`` copies the raw extract of exported slices in a window aside;
    a failed capture is logged and never fails the export.  ``balance=False``
    saves the shuffle by slice where ``events`` are already stored by hour.
    ``record_failed`` writes the failed slices and their errors beside the log
    version, before it (see ``find_failed_hours``).

    The log is written as it is claimed and again as it is started, before the first event
    row, so other runs see the slices taken and a run that dies leaves them
    marked as running (see ``find_claimed_log`` and ``find_started_log``).
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    # A wrong variant or an extract lacking declared columns fails the run at
    # once, naming them, before anything is written.
    require_columns(events, layout_for(variant, layout))
    claimed = job_log if resume else L.claim(job_log, run_id, now, min_rows)
    mine, blocked = plan_run(claimed, run_id, resume)
    runnable = [s for s in mine if s not in set(blocked)]
    if mine:
        versions = {} if resume else {"claimed": ([], [])}
        for name, (running, back) in (versions | {"started": (runnable, blocked)}).items():
            version = L.close_run(job_log, run_id, now, running, [], back, min_rows, resume)
            version.write.parquet(_attempts(spark, f"{log_version_path(log_root, run_id)}.{name}")[1])

    counts = count_slice_rows(events, runnable)
    empty = [s for s in runnable if counts.get(s, 0) == 0]
    to_write = [s for s in runnable if counts.get(s, 0) > 0]

    source = events
    if stage_root is not None and to_write:
        stage_extract(select_hours(events, to_write), stage_root, run_id, layout, stage_file_bytes)
        # By partition column, not by folder name: Spark escapes some characters of a run id there.
        source = (
            read_staging_area(spark, stage_root)
            .where(F.col(S.PART_RUN) == F.lit(run_id))
            .withColumnRenamed(S.PART_DATE, S.LOG_DATE)
            .withColumnRenamed(S.PART_HOUR, S.LOG_HOUR)
        )

    if capture is not None and to_write:
        _capture(source, to_write, run_id, layout, capture)

    def write(batch: Sequence[Slice]) -> None:
        # Staged folders hold one slice each, so their rows need no second shuffle.
        write_conformed(
            select_hours(source, batch), output_root, layout, variant, row_check, balance and stage_root is None
        )

    errors: dict[Slice, str] = {}
    written: list[Slice] = []
    failed: list[Slice] = []
    step = batch_slices or max(len(to_write), 1)
    for i in range(0, len(to_write), step):
        w, f = write_isolated(write, to_write[i : i + step], errors)
        written += w
        failed += f

    if row_check and written:
        # An hour of which the check left no row was not written.
        checked = _output_rows(select_hours(source, written), layout, variant, row_check)
        left = {(r[0], r[1]) for r in checked.select(S.PART_DATE, S.PART_HOUR).distinct().collect()}
        empty += [s for s in written if s not in left]
        written = [s for s in written if s in left]

    if record_failed:
        rows = [(*s, errors[s]) for s in sorted(failed)]
        path = _attempts(spark, log_version_path(log_root, run_id) + ".failed")[1]
        spark.createDataFrame(rows, FAILED_SCHEMA).coalesce(1).write.parquet(path)

    released = sorted(set(mine) - set(written))
    # Claim, start, complete and release in one projection over the input log.
    new_log = L.close_run(job_log, run_id, now, runnable, written, released, min_rows, resume)
    path = write_log_version(new_log, log_root, run_id)

    manifest = partition_manifest(spark, output_root, written) if written else None
    return ExportOutcome(
        run_id=run_id,
        now=now,
        output_root=output_root,
        log_path=path,
        log=spark.read.parquet(path),
        exported=written,
        blocked=blocked,
        empty=empty,
        failed=sorted(failed),
        errors=errors,
        manifest=manifest,
    )


def export_after_recovery(
    spark: SparkSession, events: DataFrame, job_log: DataFrame, *, log_root: str, run_id: str, now: dt.datetime,
    max_minutes: int, **kwargs,
) -> ExportOutcome:
    """Free the hours that dead runs hold, then export them with the other waiting hours.

    The log without dead runs is a version of its own, which the export continues.
    """
    alive = L.expire_runs(job_log, now, max_minutes)
    path = _attempts(spark, log_version_path(log_root, run_id) + ".recovered")[1]
    alive.write.parquet(path)
    return export_pending(spark, events, spark.read.parquet(path), log_root=log_root, run_id=run_id, now=now, **kwargs)


def next_run_id(run_id: str) -> str:
    """A new run id derived from the previous one (``jr_`` and 64 hex digits)."""
    return "jr_" + hashlib.sha256(run_id.encode()).hexdigest()


def export_until_idle(
    spark: SparkSession,
    events: DataFrame,
    job_log: DataFrame,
    *,
    output_root: str,
    log_root: str,
    first_run_id: str,
    now: dt.datetime | None = None,
    min_rows: int = L.DEFAULT_MIN_ROWS,
    max_runs: int | None = None,
    **kwargs,
) -> list[ExportOutcome]:
    """Run exports one after another, each on the previous run's log version,
    until a run exports nothing.  Each version is a written table, which also
    cuts the lineage between runs."""
    outcomes: list[ExportOutcome] = []
    current, run_id = job_log, first_run_id
    while True:
        out = export_pending(
            spark, events, current, output_root=output_root, log_root=log_root,
            run_id=run_id, now=now, min_rows=min_rows, **kwargs,
        )
        outcomes.append(out)
        if not out.exported or (max_runs is not None and len(outcomes) >= max_runs):
            return outcomes
        current, run_id = out.log, next_run_id(run_id)


def pending_typed_rows(events: DataFrame, job_log: DataFrame, min_rows: int = L.DEFAULT_MIN_ROWS,
                       layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> DataFrame:
    """Typed event rows of every waiting, unblocked slice; the log is not changed."""
    hours = L.unblocked_hours(L.claimable_hours(job_log, min_rows), job_log)
    rows = select_hours(events, hours)
    return conform_variant(rows, PARSED, layout, keep=(S.LOG_DATE, S.LOG_HOUR))


def run_work_rows(events: DataFrame, job_log: DataFrame, run_id: str, now=None,
                  min_rows: int = L.DEFAULT_MIN_ROWS) -> tuple[DataFrame, list[Slice]]:
    """Event rows of the slices a new run would export (claimed, started, owned)."""
    claimed = L.claim(job_log, run_id, now, min_rows)
    mine, blocked = plan_run(claimed, run_id)
    runnable = [s for s in mine if s not in set(blocked)]
    return events.where(in_slices(runnable)), runnable
