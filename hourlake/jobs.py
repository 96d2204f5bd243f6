"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder holding ``adlog.parquet`` (the
warehouse event log), ``adlog_staged.parquet`` (extracts found in the staging
area) and ``export_job_log.parquet`` (the job log), and returns a DataFrame.
Jobs that write (exports, captures, replays, staging) write under a new
folder inside the session's shared checkpoint folder and return what they
wrote, read back.

The fixed parameters below are those of the operational runs these jobs
examine: the id of a fresh export run, the run that is in progress, the run
that stopped part way, the common clock of a run, and the capture window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import functions as HF
from hourlake import spec as S
from hourlake.operators import delivery as D
from hourlake.operators import joblog as L
from hourlake.operators import log_reports as R
from hourlake.operators import quality as Q
from hourlake.operators.conform import (
    PARSED,
    RAW_CTMAP,
    check_extract_columns,
    conform_variant,
    project_extract,
)
from hourlake.operators.hours import filter_hour, filter_time_window, select_hours, slice_start_times
from hourlake.plans.export import (
    export_pending,
    export_after_recovery,
    export_until_idle,
    find_claimed_log,
    find_started_log,
    pending_typed_rows,
    run_work_rows,
    write_conformed,
)
from hourlake.operators.staged_runs import rerun_diff, whole_slices
from hourlake.plans import upkeep
from hourlake.plans.replay import capture_and_replay, replay
from hourlake.sources.lake import capture_raw, file_manifest, partition_manifest, read_written, write_sized
from hourlake.sources.staging import StagingArea, read_staged_slice, stage_extract, staged_manifest, write_staging_area
from hourlake.sources.tables import EVENTS, JOB_LOG, STAGED, load_table
from hourlake.sources.warehouse import ParquetWarehouse, sql_over_view
from hourlake.sources.workspace import new_work_dir
from hourlake.streaming.load_notices import NoticeExporter, stream_export_notices
from hourlake.streaming.staged_files import stream_conform_staged

NEW_RUN = "jr_0000000000000000000000000000000000000000000000000000000000000001"
RUN_IN_PROGRESS = "jr_9c360bb9ac72d24dbd1b903a315a85a29e3b5db454ee0115ff6c953b786b22cd"
RUN_STOPPED = "jr_f4266f0cd23bd8de71efbdfd160e73d00cee13d79a49f065c61dc944cc782feb"
RUN_CLOCK = dt.datetime(2024, 4, 16, 9, 0, 0)
MIN_ROWS = L.DEFAULT_MIN_ROWS

# No export run lasts longer.
LONGEST_RUN_MINUTES = 2880

# The capture window: a Friday evening that the staging area always holds.
CAPTURE_DATE = dt.date(2024, 4, 12)
CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR = 19, 22
# The slice shown by the single-hour selection (the Friday evening peak).
PEAK_SLICE = (dt.date(2024, 4, 12), 20)

_LOG_KEYS = (S.LOG_DATE, S.LOG_HOUR)
_PART_KEYS = (S.PART_DATE, S.PART_HOUR, S.PART_RUN)


def _events(spark, folder):
    return load_table(spark, folder, EVENTS)


def _staged(spark, folder):
    return load_table(spark, folder, STAGED)


def _log(spark, folder):
    return load_table(spark, folder, JOB_LOG)


# --- conform -------------------------------------------------------------------


def conform_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged extracts in the typed layout (ctmap parsed), with their staging keys."""
    return conform_variant(_staged(spark, folder), PARSED, keep=_PART_KEYS)


def conform_staged_raw_ctmap(spark: SparkSession, folder: str) -> DataFrame:
    """Staged extracts in the typed layout with ctmap kept as its JSON text."""
    return conform_variant(_staged(spark, folder), RAW_CTMAP, keep=_PART_KEYS)


def conform_warehouse_log(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: every hour of the warehouse log conformed into a new output table."""
    return write_conformed(_events(spark, folder), new_work_dir(spark, "rebuild"))


def project_extract_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 101 raw export columns in order, event time as text, with the slice keys."""
    return project_extract(_events(spark, folder), keep=_LOG_KEYS)


def format_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event time rendered as the export writes it."""
    ev = _events(spark, folder)
    text = HF.format_event_time(F.col("TIME"), ev.schema["TIME"].dataType)
    return ev.select("KEYPART", "TIME", text.alias("time_text"))


def cast_bigint_columns(spark: SparkSession, folder: str) -> DataFrame:
    """KEYPART and the nine 64-bit columns as bigint (truncated; null when out of range)."""
    return Q.typed_columns(_events(spark, folder), (S.BIGINT,))


def cast_int_columns(spark: SparkSession, folder: str) -> DataFrame:
    """KEYPART and the eleven 32-bit columns as int (truncated; null when out of range)."""
    return Q.typed_columns(_events(spark, folder), (S.INT,))


def cast_revenue_double(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue as a double; the other two money columns keep their decimal type."""
    return Q.revenue_columns(_events(spark, folder))


def parse_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    """KEYPART and the 29 JSON list columns parsed; a bad value nulls only its column."""
    return Q.typed_columns(_events(spark, folder), (S.JSON_LIST,))


def parse_ctmap(spark: SparkSession, folder: str) -> DataFrame:
    """KEYPART and the targeting multimap parsed into map<string, array<string>>."""
    return Q.typed_columns(_events(spark, folder), (S.JSON_MAP,))


def check_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The staged extract's columns checked against the declared layout."""
    return check_extract_columns(spark, _staged(spark, folder))


# --- slices --------------------------------------------------------------------


def filter_hour_slice(spark: SparkSession, folder: str) -> DataFrame:
    """One hour of the warehouse log (the Friday evening peak), by its partition columns."""
    return filter_hour(_events(spark, folder), *PEAK_SLICE)


def staged_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Staged slices of the capture date whose hour lies in the window, both ends included."""
    return filter_time_window(_staged(spark, folder), CAPTURE_DATE, CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR)


def events_in_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the waiting slices; the work list repeats a slice once per waiting row."""
    return select_hours(_events(spark, folder), L.pending_rows(_log(spark, folder), MIN_ROWS))


def log_slice_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged hour with its zoneless start timestamp."""
    return slice_start_times(_log(spark, folder))


# --- job log -------------------------------------------------------------------


def pending_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Job-log rows waiting for export: more than 10 rows, no start time, no owner."""
    return L.pending_rows(_log(spark, folder), MIN_ROWS)


def unblocked_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting hours that no export is still running."""
    log = _log(spark, folder)
    return L.unblocked_hours(L.claimable_hours(log, MIN_ROWS), log)


def run_distinct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct hours the in-progress run owns, whatever their status."""
    return L.run_hours(_log(spark, folder), RUN_IN_PROGRESS)


def ordered_run_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The in-progress run's hours, oldest first, with their position."""
    return L.ordered_run_hours(_log(spark, folder), RUN_IN_PROGRESS)


def owned_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The in-progress run's hours where it holds a 'Running' row."""
    log = _log(spark, folder)
    return L.owned_running_hours(L.run_hours(log, RUN_IN_PROGRESS), log, RUN_IN_PROGRESS)


def lost_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The in-progress run's hours where it holds no 'Running' row (to be released)."""
    log = _log(spark, folder)
    return L.lost_hours(L.run_hours(log, RUN_IN_PROGRESS), log, RUN_IN_PROGRESS)


def log_claim(spark: SparkSession, folder: str) -> DataFrame:
    """The log after a fresh run claims every waiting row."""
    return L.claim(_log(spark, folder), NEW_RUN, RUN_CLOCK, MIN_ROWS)


def log_start(spark: SparkSession, folder: str) -> DataFrame:
    """The log after the in-progress run starts its unblocked hours."""
    log = _log(spark, folder)
    return L.start(log, RUN_IN_PROGRESS, L.run_hours(log, RUN_IN_PROGRESS), RUN_CLOCK)


def log_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The log after the in-progress run completes all its hours."""
    log = _log(spark, folder)
    return L.complete(log, RUN_IN_PROGRESS, L.run_hours(log, RUN_IN_PROGRESS), RUN_CLOCK)


def log_release(spark: SparkSession, folder: str) -> DataFrame:
    """The log after the stopped run gives all its hours back."""
    log = _log(spark, folder)
    return L.release(log, RUN_STOPPED, L.run_hours(log, RUN_STOPPED))


def log_state_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Job-log rows that fit none of the states the export writes."""
    return R.log_state_anomalies(_log(spark, folder))


def log_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, owners, start and completion times per exact status value."""
    return R.log_state_summary(_log(spark, folder))


def run_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: hours held and rows per state, first start and last completion."""
    return R.run_progress_report(_log(spark, folder))


def stuck_hours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours blocked by a 'Running' row that never completed, per holding run."""
    return R.stuck_hours_report(_log(spark, folder))


def pending_hours_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the next claim: waiting hours oldest first, rows, and blocking."""
    return R.pending_hours_plan(_log(spark, folder), MIN_ROWS)


def hour_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: rows the job log announces against rows the warehouse log holds."""
    return R.hour_count_reconciliation(_log(spark, folder), _events(spark, folder))


def unexported_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with events but no completed export, with their waiting log rows."""
    return R.unexported_hours(_log(spark, folder), _events(spark, folder), MIN_ROWS)


def export_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What the next export run would do with each waiting hour; nothing is changed."""
    return R.export_dry_run(_log(spark, folder), _events(spark, folder), MIN_ROWS)


def export_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per exported hour: delay from the hour's end to its first completion."""
    return R.export_lag_report(_log(spark, folder))


def empty_claimed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting hours without any warehouse row; an export releases them."""
    return R.empty_claimed_hours(_log(spark, folder), _events(spark, folder), MIN_ROWS)


# --- data quality --------------------------------------------------------------


def cast_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and integer column: values that become null when cast."""
    return Q.cast_losses(_events(spark, folder))


def json_parse_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and JSON column: text present but lost when parsed."""
    return Q.json_parse_losses(_events(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: rows timed before or after their hour, null times, worst lateness."""
    return Q.late_event_report(_events(spark, folder))


def time_usec_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose microsecond column disagrees with the event time read as UTC."""
    return Q.time_usec_mismatch(_events(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring more than once, equal in all 103 columns, with their count."""
    return Q.duplicate_rows(_events(spark, folder))


def ctmap_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per targeting key: rows having it, and rows where it maps to null."""
    return Q.ctmap_key_inventory(_events(spark, folder))


def ctmap_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose ctmap text parses to null: where the two variants differ."""
    return Q.ctmap_variant_diff(_staged(spark, folder))


def stale_staged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged hours held by two or more runs, which the export never cleans up."""
    return Q.stale_staged_runs(_staged(spark, folder))


# --- exports -------------------------------------------------------------------


def _export(spark: SparkSession, folder: str, label: str, **kwargs):
    work = new_work_dir(spark, label)
    return export_pending(
        spark, _events(spark, folder), _log(spark, folder),
        output_root=f"{work}/table", log_root=f"{work}/log",
        **{"run_id": NEW_RUN, "now": RUN_CLOCK, "min_rows": MIN_ROWS, **kwargs},
    )


def export_pending_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The export run; returns the rows it wrote to the output table."""
    out = _export(spark, folder, "export")
    if not out.exported:
        empty = _events(spark, folder).where(F.lit(False))
        return conform_variant(empty, PARSED, keep=_LOG_KEYS).withColumnsRenamed(
            {S.LOG_DATE: S.PART_DATE, S.LOG_HOUR: S.PART_HOUR})
    return spark.read.parquet(out.output_root)


def export_log_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The log as the export run claims, starts and finishes its hours, one version each."""
    out = _export(spark, folder, "export-versions")
    log_root = out.log_path.rsplit("/", 1)[0]
    # A run that finds nothing to claim leaves the log as it is.
    steps = [find(spark, log_root, out.run_id) or out.log_path for find in (find_claimed_log, find_started_log)]
    versions = [spark.read.parquet(path).select(F.lit(n).alias("version"), *L.LOG_COLUMNS) for n, path in enumerate([*steps, out.log_path], 1)]
    return versions[0].unionByName(versions[1]).unionByName(versions[2])


def recover_dead_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Free the hours of runs that began more than two days ago and export them with the waiting ones; the log afterwards."""
    work = new_work_dir(spark, "recover")
    return export_after_recovery(
        spark, _events(spark, folder), _log(spark, folder), output_root=f"{work}/table", log_root=f"{work}/log",
        run_id=NEW_RUN, now=RUN_CLOCK, min_rows=MIN_ROWS, max_minutes=LONGEST_RUN_MINUTES,
    ).log


def export_run_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """The job log as the export run leaves it (a new version; the input is untouched)."""
    return _export(spark, folder, "export-log").log


def export_partition_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions written by the export run, with path and row count."""
    out = _export(spark, folder, "export-manifest")
    if out.manifest is None:
        return spark.createDataFrame([], "date date, hour int, path string, rows bigint")
    return out.manifest


def export_until_idle_log(spark: SparkSession, folder: str) -> DataFrame:
    """Export runs one after another until one exports nothing; the last log."""
    work = new_work_dir(spark, "until-idle")
    runs = export_until_idle(
        spark, _events(spark, folder), _log(spark, folder),
        output_root=f"{work}/table", log_root=f"{work}/log",
        first_run_id=NEW_RUN, now=RUN_CLOCK, min_rows=MIN_ROWS,
    )
    return runs[-1].log


def resume_export_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the stopped run under its own id; it finishes the slices it still owns and claims no others."""
    return _export(spark, folder, "resume", run_id=RUN_STOPPED, resume=True).log


def restate_late_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Slices already exported once that the run re-reads whole because late loads arrived.

    For each: when it was last completed before, the late rows claimed, and the
    rows now in the output table, which equal the slice's full row count.
    """
    log = _log(spark, folder)
    out = _export(spark, folder, "restate")
    previously = (
        # A released row keeps its completion time, so the time, not the status, tells of an earlier export.
        log.where(F.col(L.COMPLETED_AT).isNotNull())
        .groupBy(*_LOG_KEYS)
        .agg(F.max(L.COMPLETED_AT).alias("previously_completed_at"))
    )
    claimed = L.pending_rows(log, MIN_ROWS).groupBy(*_LOG_KEYS).agg(F.count(F.lit(1)).alias("late_notices"))
    if out.manifest is None:
        return spark.createDataFrame(
            [], "data_date date, data_hour int, previously_completed_at timestamp_ntz, late_notices bigint, rows_in_table bigint, source_rows bigint")
    written = out.manifest.select(
        F.col(S.PART_DATE).alias(S.LOG_DATE), F.col(S.PART_HOUR).alias(S.LOG_HOUR), F.col("rows").alias("rows_in_table"))
    source = R.slice_row_counts(_events(spark, folder)).withColumnRenamed("actual_rows", "source_rows")
    return previously.join(claimed, list(_LOG_KEYS)).join(written, list(_LOG_KEYS)).join(source, list(_LOG_KEYS))


def stage_hour_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Unload the raw extract of each slice the run would export; the staged slices."""
    root = new_work_dir(spark, "stage")
    rows, _ = run_work_rows(_events(spark, folder), _log(spark, folder), NEW_RUN, RUN_CLOCK, MIN_ROWS)
    stage_extract(rows, root, NEW_RUN)
    return staged_manifest(spark, root, NEW_RUN)


# --- staging, capture and replay -----------------------------------------------


def capture_raw_window(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw staged slices of the capture window aside; the copy."""
    root = new_work_dir(spark, "capture")
    capture_raw(_staged(spark, folder), root, CAPTURE_DATE, CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR)
    return read_written(_staged(spark, folder), root)


def _capture_replay(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    work = new_work_dir(spark, f"replay-{variant}")
    return capture_and_replay(
        spark, _staged(spark, folder), f"{work}/capture", f"{work}/replayed",
        CAPTURE_DATE, CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR, variant,
    )


def replay_capture_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the window and replay it with ctmap parsed; the replayed table."""
    return _capture_replay(spark, folder, PARSED)


def replay_capture_raw_ctmap(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the window and replay it with ctmap kept as text; the replayed table."""
    return _capture_replay(spark, folder, RAW_CTMAP)


def capture_and_replay_window(spark: SparkSession, folder: str) -> DataFrame:
    """The schema experiment: capture four hours and replay them with both variants.

    Returns the rows of both replays with their ``variant``; the one that keeps the
    targeting map's text has it in ``ctmap_text``.
    """
    work, staged = new_work_dir(spark, "experiment"), _staged(spark, folder)
    capture_raw(staged, f"{work}/capture", CAPTURE_DATE, CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR)
    captured = read_written(staged, f"{work}/capture")
    parsed, raw = (replay(spark, f"{work}/capture", f"{work}/{v}", v, captured=captured) for v in (PARSED, RAW_CTMAP))
    raw = raw.withColumnRenamed("ctmap", "ctmap_text").withColumn("variant", F.lit(RAW_CTMAP))
    return parsed.withColumn("variant", F.lit(PARSED)).unionByName(raw, allowMissingColumns=True)


def read_one_staged_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Lay one staged extract out as in the staging area and read its folder back."""
    root = new_work_dir(spark, "staging-area")
    staged = _staged(spark, folder)
    # The first slice of the capture window, else the first staged slice.
    in_window = F.col(S.PART_DATE).eqNullSafe(F.lit(CAPTURE_DATE)) & F.col(S.PART_HOUR).between(
        CAPTURE_FROM_HOUR, CAPTURE_TO_HOUR)
    pick = (
        staged.select(*_PART_KEYS, F.coalesce(in_window, F.lit(False)).alias("w")).distinct()
        .orderBy(F.col("w").desc(), *_PART_KEYS).first()
    )
    if pick is None:
        return staged.drop(*_PART_KEYS)
    for key, value in zip(_PART_KEYS, pick):
        staged = staged.where(F.col(key) == F.lit(value))
    write_staging_area(staged, root)
    return read_staged_slice(spark, root, pick[0], pick[1], pick[2])


def write_staged_sized_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged extracts rewritten in files capped near 150 MiB; one row per file."""
    root = new_work_dir(spark, "sized")
    write_sized(_staged(spark, folder), root)
    return file_manifest(spark, root)


def sql_over_staged_view(spark: SparkSession, folder: str) -> DataFrame:
    """Caller SQL over the staged rows: rows, filled requests and smartphone rows per staged slice."""
    sql = (
        "SELECT date, hour, job_run_id, count(*) AS rows, count_if(ISFILLEDREQUEST) AS filled, "
        "count_if(lower(DEVICECATEGORY) = :device) AS device_rows FROM staged_rows GROUP BY date, hour, job_run_id"
    )
    return sql_over_view(spark, _staged(spark, folder), "staged_rows", sql, {"device": "smartphone"})


def scan_warehouse_query(spark: SparkSession, folder: str) -> DataFrame:
    """The run's hour list as the warehouse computes it, loaded as a DataFrame."""
    wh = ParquetWarehouse(spark, folder, [JOB_LOG])
    return wh.query(
        "SELECT DISTINCT data_date, data_hour FROM export_job_log WHERE processor_job_id = :run",
        {"run": RUN_IN_PROGRESS},
    )


def overwrite_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace whole hours of a table and leave the others as they were.

    The table is built from the warehouse log; the waiting hours of the job
    log are then exported again (an idempotent rerun), and every hour the
    staging area holds from exactly one run is replaced by that run's
    conformed extract (hours staged by several runs are ambiguous and left
    alone).  Returns each partition's path and rows, and where it came from.
    """
    root = new_work_dir(spark, "overwrite")
    events = _events(spark, folder)
    write_conformed(events, root)
    waiting = select_hours(events, L.pending_rows(_log(spark, folder), MIN_ROWS))
    write_conformed(waiting, root)

    staged = _staged(spark, folder)
    single = (
        staged.groupBy(S.PART_DATE, S.PART_HOUR)
        .agg(F.count_distinct(S.PART_RUN).alias("runs"))
        .where(F.col("runs") == 1)
        .select(F.col(S.PART_DATE).alias(S.LOG_DATE), F.col(S.PART_HOUR).alias(S.LOG_HOUR))
    )
    from_staging = select_hours(
        staged.withColumnsRenamed({S.PART_DATE: S.LOG_DATE, S.PART_HOUR: S.LOG_HOUR}), single
    )
    write_conformed(from_staging, root)

    def marked(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(F.col(S.LOG_DATE).alias(S.PART_DATE), F.col(S.LOG_HOUR).alias(S.PART_HOUR))
            .distinct()
            .withColumn("source", F.lit(source))
        )

    restaged = marked(single, "staging")
    rerun = marked(waiting, "warehouse, exported again").join(restaged, [S.PART_DATE, S.PART_HOUR], "left_anti")
    sources = restaged.unionByName(rerun)
    return partition_manifest(spark, root).join(sources, [S.PART_DATE, S.PART_HOUR], "left").select(
        S.PART_DATE, S.PART_HOUR, "path", "rows", F.coalesce("source", F.lit("warehouse")).alias("source"))


def staged_rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Hours staged by several runs: each run's rows, and how many it lacks of what the runs have together."""
    return rerun_diff(_staged(spark, folder))


def restore_hours_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild output hours from everything that runs staged of them; a few columns of every restored row."""
    rows = whole_slices(_staged(spark, folder)).withColumnsRenamed({S.PART_DATE: S.LOG_DATE, S.PART_HOUR: S.LOG_HOUR})
    restored = write_conformed(rows, new_work_dir(spark, "restored"))
    return restored.select(S.PART_DATE, S.PART_HOUR, "Time", "KeyPart", "LineItemId", "impressions", "revenue")


def clean_staging_area(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the staged extracts out as a staging area and delete those that no unfinished export needs."""
    area = StagingArea(spark)
    area.write(_staged(spark, folder))
    return area.clean(_log(spark, folder))


# --- delivery ------------------------------------------------------------------


def hourly_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery per hour and ad unit, written as a table whose hours can be replaced one by one."""
    return upkeep.refresh_delivery(_events(spark, folder), new_work_dir(spark, "delivery"))


def reader_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reader session, with its pages, entry page, times and revenue."""
    return D.reader_sessions(_events(spark, folder))


def line_item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many users saw each line item once, twice and so on."""
    return D.line_item_frequency(_events(spark, folder))


def targeting_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each targeting key and value brings."""
    return D.targeting_values(_events(spark, folder))


def page_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What each article earns, however its address was written."""
    return D.page_revenue(_events(spark, folder))


def ab_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per session of each group of a site experiment, with standard errors."""
    return D.ab_test(_events(spark, folder))


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many readers any two audience segments share."""
    return D.segment_overlap(_events(spark, folder))


def erase_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole log, then erase every reader who restricted the use of their data; rows erased and kept per hour."""
    events, root = _events(spark, folder), new_work_dir(spark, "erasure")
    asked = events.where("SERVINGRESTRICTION = 'Restricted data processing'").select("USERID")
    return upkeep.erase_readers(write_conformed(events, root), root, asked)


# --- streaming -----------------------------------------------------------------


def stream_conform_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Conform staged files as they arrive; processes what is there, then stops."""
    work = new_work_dir(spark, "stream-conform")
    schema = _staged(spark, folder).schema
    # The table is one flat file mixing all slices: cluster each batch by slice.
    q = stream_conform_staged(spark, folder, schema, f"{work}/table", f"{work}/checkpoint",
                              file_glob=f"{STAGED}.parquet")
    q.awaitTermination()
    return read_written(conform_staged(spark, folder), f"{work}/table")


def stream_export_new_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Job-log rows arrive as load notices; each micro-batch is exported. The last log."""
    work = new_work_dir(spark, "stream-export")
    base = spark.createDataFrame([], L.LOG_SCHEMA)
    exporter = NoticeExporter(spark, lambda: _events(spark, folder), base, output_root=f"{work}/table",
                              log_root=f"{work}/log", stream_name=work, now=RUN_CLOCK, min_rows=MIN_ROWS)
    q = stream_export_notices(spark, folder, exporter, f"{work}/checkpoint", file_glob=f"{JOB_LOG}.parquet")
    q.awaitTermination()
    if not exporter.outcomes:
        return base
    return exporter.outcomes[-1].log


def entry_pending_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every waiting, unblocked slice, without changing the log."""
    return pending_typed_rows(_events(spark, folder), _log(spark, folder), MIN_ROWS)

