"""The export job log: which slices wait, who owns them, and their transitions.

The job log has one row per load notice of a slice and no key.  Parquet has
no ``UPDATE``, so each transition is a pure function from one log version to
the next: every assignment is evaluated in one projection over the old row,
the row count never changes, and callers write the result to a new location.
Transitions give no mutual exclusion between concurrent writers; a single
writer per log version is assumed.

Slice lists (distinct date and hour) hold at most 24 rows per date.  The
standalone transitions join them to the log with plain joins: Spark
broadcasts them after checking their actual size against the broadcast
threshold (adaptive execution measures it at run time) and shuffles
otherwise.  ``close_run`` takes lists an export run already holds and uses
them as literal predicates instead.  The log itself is never broadcast or
collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hourlake import spec as S
from hourlake.operators.hours import in_slices, order_hours, slice_keys

# Status values written by the export (compared exactly, case included).
STARTED, RUNNING, DONE = "Started", "Running", "Done"
DEFAULT_MIN_ROWS = 10

ROW_COUNT = "row_count"
STARTED_AT = "process_started_at"
COMPLETED_AT = "process_completed_at"
OWNER = "processor_job_id"
STATUS = "status"

LOG_SCHEMA = StructType(
    [
        StructField(S.LOG_DATE, DateType()),
        StructField(S.LOG_HOUR, IntegerType()),
        StructField(ROW_COUNT, LongType()),
        StructField(STARTED_AT, TimestampNTZType()),
        StructField(COMPLETED_AT, TimestampNTZType()),
        StructField(OWNER, StringType()),
        StructField(STATUS, StringType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
KEYS = [S.LOG_DATE, S.LOG_HOUR]


def _c(name: str) -> Column:
    return F.col(name)


def _true(cond: Column) -> Column:
    """Null-safe predicate: null counts as false."""
    return F.coalesce(cond, F.lit(False))


def _ts(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    # Through text, so the wall-clock value never passes through a time zone.
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def is_claimable(min_rows: int = DEFAULT_MIN_ROWS) -> Column:
    """Waiting row: more than ``min_rows`` rows, no start time, no owner; status ignored."""
    return _true((_c(ROW_COUNT) > F.lit(min_rows)) & _c(STARTED_AT).isNull() & _c(OWNER).isNull())


def is_blocking() -> Column:
    """A running export: status exactly 'Running', started and not completed."""
    return _true((_c(STATUS) == F.lit(RUNNING)) & _c(STARTED_AT).isNotNull() & _c(COMPLETED_AT).isNull())


def owned_by(run_id: str) -> Column:
    """Rows whose owner is exactly ``run_id`` (null-safe)."""
    return _true(_c(OWNER) == F.lit(run_id))


def unfinished_by(run_id: str) -> Column:
    """Rows that ``run_id`` owns and has not completed."""
    return owned_by(run_id) & ~_true(_c(STATUS) == F.lit(DONE))


# --- selections ----------------------------------------------------------------


def pending_rows(log: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Every claimable row, unchanged; the test is per row, never per slice total."""
    return log.where(is_claimable(min_rows))


def claimable_hours(log: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Distinct slices with a claimable row."""
    return slice_keys(pending_rows(log, min_rows))


def blocked_hours(log: DataFrame, exempt_run: str | None = None) -> DataFrame:
    """Slices with a running export.  ``exempt_run`` ignores that run's own rows
    (used when a stopped run resumes the slices it still holds)."""
    cond = is_blocking()
    if exempt_run is not None:
        cond = cond & ~owned_by(exempt_run)
    return slice_keys(log.where(cond))


def unblocked_hours(hours: DataFrame, log: DataFrame, exempt_run: str | None = None) -> DataFrame:
    """Drop slices that another export is still running (any owner blocks)."""
    return slice_keys(hours).join(blocked_hours(log, exempt_run), KEYS, "left_anti")


def run_hours(log: DataFrame, run_id: str) -> DataFrame:
    """Distinct slices in which ``run_id`` owns a row, whatever the status."""
    return slice_keys(log.where(owned_by(run_id)))


def ordered_run_hours(log: DataFrame, run_id: str) -> DataFrame:
    """The run's slices, oldest first, with their position."""
    return order_hours(run_hours(log, run_id))


def _running_rows_of(log: DataFrame, run_id: str) -> DataFrame:
    return slice_keys(log.where(owned_by(run_id) & _true(_c(STATUS) == F.lit(RUNNING))))


def owned_running_hours(hours: DataFrame, log: DataFrame, run_id: str) -> DataFrame:
    """Slices in which the run actually holds a 'Running' row."""
    return slice_keys(hours).join(_running_rows_of(log, run_id), KEYS, "left_semi")


def lost_hours(hours: DataFrame, log: DataFrame, run_id: str) -> DataFrame:
    """Slices in which the run holds no 'Running' row: lost, to be released."""
    return slice_keys(hours).join(_running_rows_of(log, run_id), KEYS, "left_anti")


# --- transitions ---------------------------------------------------------------

_HIT = "__in_hours"


def _mark(log: DataFrame, hours: DataFrame) -> DataFrame:
    """Left join to the slice list (small, so broadcast after Spark's size check);
    adds a boolean hit column."""
    keyed = slice_keys(hours).withColumn(_HIT, F.lit(True))
    return log.join(keyed, KEYS, "left").withColumn(_HIT, _true(_c(_HIT)))


def _assign(df: DataFrame, match: Column, values: dict[str, Column]) -> DataFrame:
    """Apply all assignments to matching rows in one projection over the old row."""
    out = [
        (F.when(match, values[c]).otherwise(_c(c)) if c in values else _c(c)).alias(c)
        for c in LOG_COLUMNS
    ]
    return df.select(*out)


def claim(log: DataFrame, run_id: str, now=None, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Every claimable row gets the run as owner, a start time and 'Started'."""
    return _assign(
        log,
        is_claimable(min_rows),
        {OWNER: F.lit(run_id), STARTED_AT: _ts(now), STATUS: F.lit(STARTED)},
    )


def start(log: DataFrame, run_id: str, hours: DataFrame, now=None, exempt_own: bool = False) -> DataFrame:
    """The run's rows in unblocked listed slices become 'Running' with a new start time.

    Blocking is judged on the log before this update; the run's own stuck row
    blocks too unless ``exempt_own`` (a stopped run resuming its slices).
    """
    runnable = unblocked_hours(hours, log, run_id if exempt_own else None)
    marked = _mark(log, runnable)
    return _assign(
        marked,
        _c(_HIT) & owned_by(run_id),
        {STARTED_AT: _ts(now), STATUS: F.lit(RUNNING)},
    )


def complete(log: DataFrame, run_id: str, hours: DataFrame, now=None) -> DataFrame:
    """The run's rows in the listed slices become 'Done' with a completion time."""
    marked = _mark(log, hours)
    return _assign(
        marked,
        _c(_HIT) & owned_by(run_id),
        {COMPLETED_AT: _ts(now), STATUS: F.lit(DONE)},
    )


def release(log: DataFrame, run_id: str, hours: DataFrame) -> DataFrame:
    """The run's rows in the listed slices are given back; completion time is kept."""
    marked = _mark(log, hours)
    return _assign(
        marked,
        _c(_HIT) & owned_by(run_id),
        {
            OWNER: F.lit(None).cast("string"),
            STARTED_AT: F.lit(None).cast("timestamp_ntz"),
            STATUS: F.lit(None).cast("string"),
        },
    )


def settle(
    log: DataFrame,
    run_id: str,
    done_hours: DataFrame,
    released_hours: DataFrame,
    now=None,
) -> DataFrame:
    """Complete the run's rows in ``done_hours`` and release them in
    ``released_hours``, in one projection: the closing update of an export
    run.  A slice in both lists counts as done."""
    done = slice_keys(done_hours)
    back = slice_keys(released_hours).join(done, KEYS, "left_anti")  # done wins; never two rows per slice
    outcome = done.withColumn(_HIT, F.lit(True)).unionByName(back.withColumn(_HIT, F.lit(False)))
    marked = log.join(outcome, KEYS, "left")
    mine = owned_by(run_id)
    is_done = mine & _true(_c(_HIT))
    is_back = mine & _true(~_c(_HIT))
    null = {c: F.lit(None).cast(LOG_SCHEMA[c].dataType) for c in (OWNER, STARTED_AT, STATUS)}
    out = []
    for c in LOG_COLUMNS:
        e = _c(c)
        if c == COMPLETED_AT:
            e = F.when(is_done, _ts(now)).otherwise(e)
        elif c == STATUS:
            e = F.when(is_done, F.lit(DONE)).when(is_back, null[c]).otherwise(e)
        elif c in null:
            e = F.when(is_back, null[c]).otherwise(e)
        out.append(e.alias(c))
    return marked.select(*out)


def close_run(
    log: DataFrame,
    run_id: str,
    now,
    runnable: list,
    written: list,
    released: list,
    min_rows: int = DEFAULT_MIN_ROWS,
    resume: bool = False,
) -> DataFrame:
    """The log as an export run leaves it, in one projection over one scan.

    Equal to ``claim``, then ``start`` on ``runnable``, then completing
    ``written`` and releasing ``released``, but the run already holds these
    (bounded) slice lists, so they become literal predicates: no join, no
    shuffle and no second read of the log.  A run that resumes claims no rows
    and leaves those it completed as they are.
    """
    claimable = F.lit(False) if resume else is_claimable(min_rows)
    mine = unfinished_by(run_id) if resume else claimable | owned_by(run_id)
    started = mine & in_slices(runnable)
    done = mine & in_slices(written)
    back = mine & in_slices(released) & ~in_slices(written)
    ts = _ts(now)
    null = {c: F.lit(None).cast(LOG_SCHEMA[c].dataType) for c in (OWNER, STARTED_AT, STATUS)}
    values = {
        OWNER: F.when(back, null[OWNER]).when(claimable, F.lit(run_id)).otherwise(_c(OWNER)),
        STARTED_AT: F.when(back, null[STARTED_AT]).when(started | claimable, ts).otherwise(_c(STARTED_AT)),
        COMPLETED_AT: F.when(done, ts).otherwise(_c(COMPLETED_AT)),
        STATUS: F.when(back, null[STATUS]).when(done, F.lit(DONE)).when(started, F.lit(RUNNING))
        .when(claimable, F.lit(STARTED)).otherwise(_c(STATUS)),
    }
    return log.select(*[(values[c] if c in values else _c(c)).alias(c) for c in LOG_COLUMNS])


def expire_runs(log: DataFrame, now: dt.datetime | Column, max_minutes: int) -> DataFrame:
    """Release the unfinished rows of runs that can't be alive any more.

    A run is dead when the earliest start of all its rows lies more than
    ``max_minutes`` before ``now``, or when it has none.  Rows without an owner are
    judged by their own start.  Done rows and completion times stay.
    """
    before = _ts(now) - F.make_interval(mins=F.lit(max_minutes))
    runs = log.where(_c(OWNER).isNotNull()).groupBy(_c(OWNER).alias("run")).agg(F.min(STARTED_AT).alias("began"))
    dead = runs.where(_c("began").isNull() | (_c("began") < before)).withColumn(_HIT, F.lit(True))
    marked = log.join(dead.select("run", _HIT), _c(OWNER) == _c("run"), "left")
    left_over = _c(OWNER).isNull() & _true(_c(STARTED_AT) < before)
    gone = (_true(_c(_HIT)) | left_over) & ~_true(_c(STATUS) == F.lit(DONE))
    return _assign(marked, gone, {c: F.lit(None).cast(LOG_SCHEMA[c].dataType) for c in (OWNER, STARTED_AT, STATUS)})


TRANSITIONS = ("claim", "start", "complete", "release")


def update_log(
    log: DataFrame,
    transition: str,
    run_id: str,
    hours: DataFrame | None = None,
    now=None,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """One named transition: ``claim`` (all waiting rows), or ``start``,
    ``complete`` or ``release`` of the run's rows in ``hours`` (default: every
    hour the run owns).  Returns the next log version; the row count never
    changes.  An unknown transition raises ``ValueError``."""
    if transition not in TRANSITIONS:
        raise ValueError(f"unknown transition {transition!r}; expected one of {TRANSITIONS}")
    if transition == "claim":
        return claim(log, run_id, now, min_rows)
    hours = run_hours(log, run_id) if hours is None else hours
    if transition == "start":
        return start(log, run_id, hours, now)
    if transition == "complete":
        return complete(log, run_id, hours, now)
    return release(log, run_id, hours)
