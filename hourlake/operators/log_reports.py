"""Read-only reports over the job log, for operators of the export.

Each report is one aggregation with map-side partial aggregation; outputs have
at most one row per slice, per status or per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.functions import seconds_between, slice_start
from hourlake.operators import joblog as L

_c = F.col


def log_state_anomalies(log: DataFrame) -> DataFrame:
    """Rows that fit none of the states the export writes (hand edits and the like).

    Valid: pending (no status, owner or start time; any completion time),
    'Started' or 'Running' with owner and start time, 'Done' with owner,
    start and completion times.  Status is compared exactly.
    """
    status, owner = _c(L.STATUS), _c(L.OWNER)
    started, completed = _c(L.STARTED_AT), _c(L.COMPLETED_AT)
    pending = status.isNull() & owner.isNull() & started.isNull()
    active = status.isin(L.STARTED, L.RUNNING) & owner.isNotNull() & started.isNotNull()
    done = (status == F.lit(L.DONE)) & owner.isNotNull() & started.isNotNull() & completed.isNotNull()
    valid = F.coalesce(pending | active | done, F.lit(False))
    return log.where(~valid).select(*L.LOG_COLUMNS)


def log_state_summary(log: DataFrame) -> DataFrame:
    """Per exact status value (null its own group): rows, owned, started, completed."""
    return log.groupBy(L.STATUS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(L.OWNER).alias("owned"),
        F.count(L.STARTED_AT).alias("started"),
        F.count(L.COMPLETED_AT).alias("completed"),
    )


def run_progress_report(log: DataFrame) -> DataFrame:
    """Per run: distinct slices held and rows in each state, to spot stopped runs."""
    status = _c(L.STATUS)
    return (
        log.where(_c(L.OWNER).isNotNull())
        .groupBy(L.OWNER)
        .agg(
            F.count_distinct(S.LOG_DATE, S.LOG_HOUR).alias("hours"),
            F.count_if(status == F.lit(L.STARTED)).alias("started_rows"),
            F.count_if(status == F.lit(L.RUNNING)).alias("running_rows"),
            F.count_if(status == F.lit(L.DONE)).alias("done_rows"),
            F.count_if(~F.coalesce(status.isin(L.STARTED, L.RUNNING, L.DONE), F.lit(False))).alias("other_rows"),
            F.min(L.STARTED_AT).alias("first_started_at"),
            F.max(L.COMPLETED_AT).alias("last_completed_at"),
        )
    )


def stuck_hours_report(log: DataFrame) -> DataFrame:
    """Slices held by a 'Running' row that never completed, per holding run."""
    return (
        log.where(L.is_blocking())
        .groupBy(S.LOG_DATE, S.LOG_HOUR, L.OWNER)
        .agg(F.count(F.lit(1)).alias("blocking_rows"), F.min(L.STARTED_AT).alias("first_started_at"))
    )


def pending_hours_plan(log: DataFrame, min_rows: int = L.DEFAULT_MIN_ROWS) -> DataFrame:
    """Dry run of the next claim: waiting slices oldest first, their rows, and blocking.

    One pass over the log; the ordering window runs over the bounded slice list.
    """
    claimable = L.is_claimable(min_rows)
    per_slice = (
        log.groupBy(S.LOG_DATE, S.LOG_HOUR)
        .agg(
            F.count_if(claimable).alias("claimable_rows"),
            F.sum(F.when(claimable, _c(L.ROW_COUNT))).alias("announced_rows"),
            F.max(L.is_blocking()).alias("blocked"),
        )
        .where(_c("claimable_rows") > 0)
    )
    w = Window.orderBy(S.LOG_DATE, S.LOG_HOUR)
    return per_slice.withColumn("position", F.row_number().over(w))


def slice_row_counts(events: DataFrame, date_col: str = S.LOG_DATE, hour_col: str = S.LOG_HOUR) -> DataFrame:
    """Rows per slice; reads only the two key columns."""
    return events.groupBy(F.col(date_col).alias(S.LOG_DATE), F.col(hour_col).alias(S.LOG_HOUR)).agg(
        F.count(F.lit(1)).alias("actual_rows")
    )


def hour_count_reconciliation(log: DataFrame, events: DataFrame) -> DataFrame:
    """Per slice of either table: announced rows in the log against rows in the events."""
    announced = log.groupBy(S.LOG_DATE, S.LOG_HOUR).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum(L.ROW_COUNT).alias("logged_rows"),
        F.count_if(_c(L.ROW_COUNT).isNull()).alias("null_counts"),
    )
    actual = slice_row_counts(events)
    joined = announced.join(actual, L.KEYS, "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        S.LOG_DATE,
        S.LOG_HOUR,
        F.coalesce("log_rows", zero).alias("log_rows"),
        F.coalesce("logged_rows", zero).alias("logged_rows"),
        F.coalesce("null_counts", zero).alias("null_counts"),
        F.coalesce("actual_rows", zero).alias("actual_rows"),
    )


def empty_claimed_hours(log: DataFrame, events: DataFrame, min_rows: int = L.DEFAULT_MIN_ROWS) -> DataFrame:
    """Slices with claimable rows but no event row at all; an export releases them."""
    claimable = (
        L.pending_rows(log, min_rows)
        .groupBy(S.LOG_DATE, S.LOG_HOUR)
        .agg(F.count(F.lit(1)).alias("claimable_rows"))
    )
    present = events.select(S.LOG_DATE, S.LOG_HOUR).distinct()
    return claimable.join(present, L.KEYS, "left_anti")


def unexported_hours(log: DataFrame, events: DataFrame, min_rows: int = L.DEFAULT_MIN_ROWS) -> DataFrame:
    """Hours holding events but no 'Done' log row: never exported yet.

    With each, its event rows and how many of its log rows wait for a claim
    (0 means no run will pick the hour up until a new load notice arrives).
    """
    done = log.where(F.col(L.STATUS) == F.lit(L.DONE)).select(S.LOG_DATE, S.LOG_HOUR).distinct()
    waiting = (
        L.pending_rows(log, min_rows)
        .groupBy(S.LOG_DATE, S.LOG_HOUR)
        .agg(F.count(F.lit(1)).alias("waiting_rows"))
    )
    return (
        slice_row_counts(events)
        .join(done, L.KEYS, "left_anti")
        .join(waiting, L.KEYS, "left")
        .select(S.LOG_DATE, S.LOG_HOUR, "actual_rows", F.coalesce("waiting_rows", F.lit(0).cast("bigint")).alias("waiting_rows"))
    )


def export_lag_report(log: DataFrame) -> DataFrame:
    """Per hour with a 'Done' row: how long after the hour ended it was first
    exported (whole seconds, truncated), and how often it was completed."""
    done = log.where((F.col(L.STATUS) == F.lit(L.DONE)) & F.col(L.COMPLETED_AT).isNotNull())
    per_slice = done.groupBy(S.LOG_DATE, S.LOG_HOUR).agg(
        F.count(F.lit(1)).alias("done_rows"),
        F.min(L.COMPLETED_AT).alias("first_completed_at"),
        F.max(L.COMPLETED_AT).alias("last_completed_at"),
    )
    slice_end = F.timestamp_add("HOUR", F.lit(1), slice_start(F.col(S.LOG_DATE), F.col(S.LOG_HOUR)))
    return per_slice.withColumn("lag_seconds", seconds_between(slice_end, F.col("first_completed_at")))


def export_dry_run(log: DataFrame, events: DataFrame, min_rows: int = L.DEFAULT_MIN_ROWS) -> DataFrame:
    """What the next export run would do with each waiting hour, changing nothing.

    Per hour with a claimable row: its claimable rows, the event rows it
    holds, and the action: ``export``, ``release: blocked`` (another export
    is running it) or ``release: no rows`` (nothing to write).
    """
    plan = pending_hours_plan(log, min_rows)
    counts = slice_row_counts(events).withColumnRenamed("actual_rows", "event_rows")
    joined = plan.join(counts, L.KEYS, "left")
    rows = F.coalesce(F.col("event_rows"), F.lit(0).cast("bigint"))
    action = (
        F.when(F.col("blocked"), F.lit("release: blocked"))
        .when(rows == 0, F.lit("release: no rows"))
        .otherwise(F.lit("export"))
    )
    return joined.select(S.LOG_DATE, S.LOG_HOUR, "claimable_rows", rows.alias("event_rows"), action.alias("action"), "position")
