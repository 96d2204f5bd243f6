"""SQL statements of what the jobs return, wherever plain SQL can state it.

Each constant is an independent statement of what a job in
:mod:`hourlake.jobs` returns, written for DuckDB over views named
``adlog``, ``adlog_staged`` and ``export_job_log``.  Tests run both and compare
the rows.  Jobs that depend on Spark's JSON reader (lenient quoting, trailing
text, number formatting) are checked against a brute-force parser instead.
"""

from __future__ import annotations

from hourlake import spec as S
from hourlake.operators.delivery import HOURLY_DELIVERY_SQL, LINE_ITEM_FREQUENCY_SQL, PAGE_REVENUE_SQL, READER_SESSIONS_SQL
from hourlake.operators.staged_runs import RERUN_DIFF_SQL, WHOLE_SLICES_SQL
from hourlake.plans.upkeep import ERASED_READERS_SQL

_NEW = "'jr_0000000000000000000000000000000000000000000000000000000000000001'"
_IN_PROGRESS = "'jr_9c360bb9ac72d24dbd1b903a315a85a29e3b5db454ee0115ff6c953b786b22cd'"
_STOPPED = "'jr_f4266f0cd23bd8de71efbdfd160e73d00cee13d79a49f065c61dc944cc782feb'"
_NOW = "TIMESTAMP '2024-04-16 09:00:00'"
_CLAIMABLE = "coalesce(row_count > 10 AND process_started_at IS NULL AND processor_job_id IS NULL, false)"
_BLOCKING = "coalesce(status = 'Running' AND process_started_at IS NOT NULL AND process_completed_at IS NULL, false)"
_LOG_COLS = "data_date, data_hour, row_count, process_started_at, process_completed_at, processor_job_id, status"

PENDING_LOG_ROWS_SQL = f"SELECT {_LOG_COLS} FROM export_job_log WHERE {_CLAIMABLE}"

UNBLOCKED_HOURS_SQL = f"""
SELECT DISTINCT data_date, data_hour FROM export_job_log l WHERE {_CLAIMABLE}
AND NOT EXISTS (SELECT 1 FROM export_job_log b WHERE b.data_date = l.data_date
                AND b.data_hour = l.data_hour AND b.status = 'Running'
                AND b.process_started_at IS NOT NULL AND b.process_completed_at IS NULL)
"""

RUN_DISTINCT_HOURS_SQL = f"SELECT DISTINCT data_date, data_hour FROM export_job_log WHERE processor_job_id = {_IN_PROGRESS}"

ORDERED_RUN_HOURS_SQL = f"""
SELECT data_date, data_hour, CAST(row_number() OVER (ORDER BY data_date, data_hour) AS INTEGER) AS position
FROM ({RUN_DISTINCT_HOURS_SQL})
"""

_RUNNING_OF_RUN = f"""EXISTS (SELECT 1 FROM export_job_log r WHERE r.data_date = h.data_date
AND r.data_hour = h.data_hour AND r.processor_job_id = {_IN_PROGRESS} AND r.status = 'Running')"""

OWNED_RUNNING_HOURS_SQL = f"SELECT * FROM ({RUN_DISTINCT_HOURS_SQL}) h WHERE {_RUNNING_OF_RUN}"
LOST_HOURS_SQL = f"SELECT * FROM ({RUN_DISTINCT_HOURS_SQL}) h WHERE NOT {_RUNNING_OF_RUN}"

LOG_CLAIM_SQL = f"""
SELECT data_date, data_hour, row_count,
  CASE WHEN c THEN {_NOW} ELSE process_started_at END AS process_started_at,
  process_completed_at,
  CASE WHEN c THEN {_NEW} ELSE processor_job_id END AS processor_job_id,
  CASE WHEN c THEN 'Started' ELSE status END AS status
FROM (SELECT *, {_CLAIMABLE} AS c FROM export_job_log)
"""

LOG_START_SQL = f"""
WITH blocked AS (SELECT DISTINCT data_date, data_hour FROM export_job_log WHERE {_BLOCKING}),
m AS (SELECT l.*, coalesce(l.processor_job_id = {_IN_PROGRESS}, false) AND b.data_date IS NULL AS hit
      FROM export_job_log l LEFT JOIN blocked b ON b.data_date = l.data_date AND b.data_hour = l.data_hour)
SELECT data_date, data_hour, row_count,
  CASE WHEN hit THEN {_NOW} ELSE process_started_at END AS process_started_at,
  process_completed_at, processor_job_id,
  CASE WHEN hit THEN 'Running' ELSE status END AS status
FROM m
"""

LOG_COMPLETE_SQL = f"""
SELECT data_date, data_hour, row_count, process_started_at,
  CASE WHEN hit THEN {_NOW} ELSE process_completed_at END AS process_completed_at,
  processor_job_id,
  CASE WHEN hit THEN 'Done' ELSE status END AS status
FROM (SELECT *, coalesce(processor_job_id = {_IN_PROGRESS}, false) AS hit FROM export_job_log)
"""

LOG_RELEASE_SQL = f"""
SELECT data_date, data_hour, row_count,
  CASE WHEN hit THEN NULL ELSE process_started_at END AS process_started_at,
  process_completed_at,
  CASE WHEN hit THEN NULL ELSE processor_job_id END AS processor_job_id,
  CASE WHEN hit THEN NULL ELSE status END AS status
FROM (SELECT *, coalesce(processor_job_id = {_STOPPED}, false) AS hit FROM export_job_log)
"""

LOG_STATE_ANOMALIES_SQL = f"""
SELECT {_LOG_COLS} FROM export_job_log WHERE NOT coalesce(
  (status IS NULL AND processor_job_id IS NULL AND process_started_at IS NULL)
  OR (status IN ('Started', 'Running') AND processor_job_id IS NOT NULL AND process_started_at IS NOT NULL)
  OR (status = 'Done' AND processor_job_id IS NOT NULL AND process_started_at IS NOT NULL
      AND process_completed_at IS NOT NULL), false)
"""

LOG_STATE_SUMMARY_SQL = """
SELECT status, count(*) AS rows, count(processor_job_id) AS owned,
  count(process_started_at) AS started, count(process_completed_at) AS completed
FROM export_job_log GROUP BY status
"""

RUN_PROGRESS_REPORT_SQL = """
SELECT processor_job_id,
  count(DISTINCT CAST(data_date AS VARCHAR) || '/' || CAST(data_hour AS VARCHAR)) AS hours,
  count(*) FILTER (WHERE status = 'Started') AS started_rows,
  count(*) FILTER (WHERE status = 'Running') AS running_rows,
  count(*) FILTER (WHERE status = 'Done') AS done_rows,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Started', 'Running', 'Done')) AS other_rows,
  min(process_started_at) AS first_started_at, max(process_completed_at) AS last_completed_at
FROM export_job_log WHERE processor_job_id IS NOT NULL GROUP BY processor_job_id
"""

STUCK_HOURS_REPORT_SQL = f"""
SELECT data_date, data_hour, processor_job_id, count(*) AS blocking_rows,
  min(process_started_at) AS first_started_at
FROM export_job_log WHERE {_BLOCKING} GROUP BY data_date, data_hour, processor_job_id
"""

PENDING_HOURS_PLAN_SQL = f"""
WITH s AS (
  SELECT data_date, data_hour, count(*) FILTER (WHERE {_CLAIMABLE}) AS claimable_rows,
    CAST(sum(row_count) FILTER (WHERE {_CLAIMABLE}) AS BIGINT) AS announced_rows,
    bool_or({_BLOCKING}) AS blocked
  FROM export_job_log GROUP BY data_date, data_hour)
SELECT *, CAST(row_number() OVER (ORDER BY data_date, data_hour) AS INTEGER) AS position
FROM s WHERE claimable_rows > 0
"""

SLICE_START_TIMES_SQL = """
SELECT DISTINCT data_date, data_hour, CAST(data_date AS TIMESTAMP) + to_hours(data_hour) AS slice_start
FROM export_job_log
"""

HOUR_COUNT_RECONCILIATION_SQL = """
WITH l AS (SELECT data_date, data_hour, count(*) AS log_rows, CAST(sum(row_count) AS BIGINT) AS logged_rows,
             count(*) FILTER (WHERE row_count IS NULL) AS null_counts
           FROM export_job_log GROUP BY ALL),
a AS (SELECT data_date, data_hour, count(*) AS actual_rows FROM adlog GROUP BY ALL)
SELECT coalesce(l.data_date, a.data_date) AS data_date, coalesce(l.data_hour, a.data_hour) AS data_hour,
  coalesce(log_rows, 0) AS log_rows, coalesce(logged_rows, 0) AS logged_rows,
  coalesce(null_counts, 0) AS null_counts, coalesce(actual_rows, 0) AS actual_rows
FROM l FULL OUTER JOIN a ON l.data_date = a.data_date AND l.data_hour = a.data_hour
"""

EMPTY_CLAIMED_HOURS_SQL = f"""
SELECT data_date, data_hour, count(*) AS claimable_rows FROM export_job_log l WHERE {_CLAIMABLE}
AND NOT EXISTS (SELECT 1 FROM adlog a WHERE a.data_date = l.data_date AND a.data_hour = l.data_hour)
GROUP BY data_date, data_hour
"""

STALE_STAGED_RUNS_SQL = """
SELECT date, hour, CAST(count(DISTINCT job_run_id) AS INTEGER) AS runs, count(*) AS staged_rows
FROM adlog_staged GROUP BY date, hour HAVING count(DISTINCT job_run_id) >= 2
"""

LATE_EVENT_REPORT_SQL = """
WITH s AS (SELECT *, CAST(data_date AS TIMESTAMP) + to_hours(data_hour) AS st FROM adlog)
SELECT data_date, data_hour, count(*) AS rows,
  count(*) FILTER (WHERE TIME < st) AS late_rows,
  count(*) FILTER (WHERE TIME >= st + INTERVAL 1 HOUR) AS after_rows,
  count(*) FILTER (WHERE TIME IS NULL) AS null_time_rows,
  CASE WHEN count(*) FILTER (WHERE TIME < st) > 0
       THEN (epoch_us(min(st)) - epoch_us(min(TIME))) // 1000000 END AS max_late_seconds
FROM s GROUP BY data_date, data_hour
"""

TIME_USEC_MISMATCH_SQL = """
SELECT KEYPART, data_date, data_hour, TIME, TRY_CAST(TIMEUSEC2 AS BIGINT) AS TimeUsec2,
  TRY_CAST(TIMEUSEC2 - epoch_us(TIME) AS BIGINT) AS diff_us
FROM adlog WHERE TIME IS NOT NULL AND TIMEUSEC2 IS NOT NULL AND TIMEUSEC2 <> epoch_us(TIME)
"""

FORMAT_EVENT_TIME_SQL = "SELECT KEYPART, TIME, strftime(TIME, '%Y-%m-%d-%H:%M:%S') AS time_text FROM adlog"


def _typed_sql(kind: str, duck_type: str) -> str:
    cols = ", ".join(f'TRY_CAST({c.source} AS {duck_type}) AS "{c.name}"' for c in S.AD_REQUEST_LAYOUT.of_kind(kind))
    return f"SELECT KEYPART, {cols} FROM adlog"


CAST_BIGINT_COLUMNS_SQL = _typed_sql(S.BIGINT, "BIGINT")
CAST_INT_COLUMNS_SQL = _typed_sql(S.INT, "INTEGER")

CAST_REVENUE_DOUBLE_SQL = """
SELECT KEYPART, CAST(REVENUE AS DOUBLE) AS revenue, ESTIMATEDBACKFILLREVENUE AS EstimatedBackfillRevenue,
  SELLERRESERVEPRICE FROM adlog
"""

CAST_LOSS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT data_date, data_hour, '{c.name}' AS "column", count(*) AS lost FROM adlog
WHERE {c.source} IS NOT NULL AND TRY_CAST({c.source} AS {'BIGINT' if c.kind == S.BIGINT else 'INTEGER'}) IS NULL
GROUP BY data_date, data_hour"""
    for c in S.AD_REQUEST_LAYOUT.of_kind(S.BIGINT, S.INT)
)

_ALL_ADLOG = ", ".join([*S.AD_REQUEST_LAYOUT.sources, "data_date", "data_hour"])
DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT KEYPART, data_date, data_hour, TIME, count(*) AS copies FROM adlog
GROUP BY {_ALL_ADLOG} HAVING count(*) > 1
"""

# The export run of a fresh run: claimed slices that are neither blocked nor
# empty are completed; the run's other claimed rows are released.
_EXPORT_RUN = """
WITH log AS (SELECT *, {claimable} AS c FROM export_job_log),
claimed AS (SELECT DISTINCT data_date, data_hour FROM log WHERE c),
exported AS (
  SELECT * FROM claimed k
  WHERE NOT EXISTS (SELECT 1 FROM export_job_log b WHERE b.data_date = k.data_date AND b.data_hour = k.data_hour
                    AND {blocking_b})
    AND EXISTS (SELECT 1 FROM adlog a WHERE a.data_date = k.data_date AND a.data_hour = k.data_hour)
    {extra}
),
m AS (SELECT l.*, l.c AND e.data_date IS NOT NULL AS done
      FROM log l LEFT JOIN exported e ON e.data_date = l.data_date AND e.data_hour = l.data_hour)
"""


def export_run_sql(extra: str = "") -> str:
    """The export run's slices and log rows, as CTEs; ``extra`` narrows the exported slices."""
    blocking_b = _BLOCKING.replace("status", "b.status").replace("process_", "b.process_")
    return _EXPORT_RUN.format(claimable=_CLAIMABLE, blocking_b=blocking_b, extra=extra)


EXPORT_LOG_SELECT = f"""
SELECT data_date, data_hour, row_count,
  CASE WHEN done THEN {_NOW} WHEN c THEN NULL ELSE process_started_at END AS process_started_at,
  CASE WHEN done THEN {_NOW} ELSE process_completed_at END AS process_completed_at,
  CASE WHEN done THEN {_NEW} WHEN c THEN NULL ELSE processor_job_id END AS processor_job_id,
  CASE WHEN done THEN 'Done' WHEN c THEN NULL ELSE status END AS status
FROM m
"""

EXPORT_RUN_JOB_LOG_SQL = export_run_sql() + EXPORT_LOG_SELECT

EXPORT_PARTITION_MANIFEST_SQL = export_run_sql() + """
SELECT e.data_date AS date, e.data_hour AS hour,
  'date=' || strftime(e.data_date, '%Y-%m-%d') || '/hour=' || CAST(e.data_hour AS VARCHAR) AS path,
  (SELECT count(*) FROM adlog a WHERE a.data_date = e.data_date AND a.data_hour = e.data_hour) AS rows
FROM exported e
"""


UNEXPORTED_HOURS_SQL = f"""
SELECT a.data_date, a.data_hour, count(*) AS actual_rows,
  coalesce((SELECT count(*) FROM export_job_log l WHERE l.data_date = a.data_date
            AND l.data_hour = a.data_hour AND {_CLAIMABLE}), 0) AS waiting_rows
FROM adlog a
WHERE NOT EXISTS (SELECT 1 FROM export_job_log d WHERE d.data_date = a.data_date
                  AND d.data_hour = a.data_hour AND d.status = 'Done')
GROUP BY a.data_date, a.data_hour
"""


EXPORT_LAG_REPORT_SQL = """
SELECT data_date, data_hour, count(*) AS done_rows, min(process_completed_at) AS first_completed_at,
  max(process_completed_at) AS last_completed_at,
  CAST(trunc((epoch_us(min(process_completed_at))
              - epoch_us(CAST(data_date AS TIMESTAMP) + to_hours(data_hour + 1))) / 1000000) AS BIGINT) AS lag_seconds
FROM export_job_log WHERE status = 'Done' AND process_completed_at IS NOT NULL
GROUP BY data_date, data_hour
"""


_DECLARED = ", ".join(f"({i}, '{c.name}')" for i, c in enumerate(S.AD_REQUEST_LAYOUT, start=1))
CHECK_EXTRACT_COLUMNS_SQL = f"""
WITH declared(position, name) AS (VALUES {_DECLARED}),
cols AS (SELECT column_name, column_type AS data_type FROM (DESCRIBE adlog_staged))
SELECT CAST(d.position AS INTEGER) AS position, d.name AS "column", c.column_name IS NOT NULL AS found,
  CASE upper(c.data_type) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
       WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
       ELSE replace(lower(c.data_type), ' ', '') END AS input_type
FROM declared d LEFT JOIN cols c ON lower(c.column_name) = lower(d.name)
"""


EXPORT_DRY_RUN_SQL = f"""
WITH plan AS ({PENDING_HOURS_PLAN_SQL}),
counts AS (SELECT data_date, data_hour, count(*) AS n FROM adlog GROUP BY ALL)
SELECT p.data_date, p.data_hour, p.claimable_rows, coalesce(c.n, 0) AS event_rows,
  CASE WHEN p.blocked THEN 'release: blocked' WHEN coalesce(c.n, 0) = 0 THEN 'release: no rows'
       ELSE 'export' END AS action, p.position
FROM plan p LEFT JOIN counts c ON c.data_date = p.data_date AND c.data_hour = p.data_hour
"""


_BEGAN = "TIMESTAMP '2024-04-14 09:00:00'"
RECOVER_DEAD_RUNS_SQL = f"""
WITH began AS (SELECT processor_job_id AS run, min(process_started_at) AS first FROM main.export_job_log
               WHERE processor_job_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT l.*, l.status IS DISTINCT FROM 'Done' AND coalesce(
             CASE WHEN run IS NULL THEN l.process_started_at < {_BEGAN} ELSE first IS NULL OR first < {_BEGAN} END, false) AS dead
           FROM main.export_job_log l LEFT JOIN began ON run = l.processor_job_id),
export_job_log AS (
  SELECT data_date, data_hour, row_count, CASE WHEN NOT dead THEN process_started_at END AS process_started_at,
    process_completed_at, CASE WHEN NOT dead THEN processor_job_id END AS processor_job_id,
    CASE WHEN NOT dead THEN status END AS status FROM marked),
""" + export_run_sql().strip().removeprefix("WITH") + EXPORT_LOG_SELECT

EXPORT_LOG_VERSIONS_SQL = f"""
WITH blocked AS (SELECT DISTINCT data_date, data_hour FROM export_job_log WHERE {_BLOCKING}),
c AS (SELECT l.*, {_CLAIMABLE} AS c, b.data_date IS NOT NULL AS b
      FROM export_job_log l LEFT JOIN blocked b ON b.data_date = l.data_date AND b.data_hour = l.data_hour),
final AS ({EXPORT_RUN_JOB_LOG_SQL})
SELECT 1 AS version, data_date, data_hour, row_count, CASE WHEN c THEN {_NOW} ELSE process_started_at END AS process_started_at,
  process_completed_at, CASE WHEN c THEN {_NEW} ELSE processor_job_id END AS processor_job_id,
  CASE WHEN c THEN 'Started' ELSE status END AS status FROM c
UNION ALL SELECT 2, data_date, data_hour, row_count, CASE WHEN c AND b THEN NULL WHEN c THEN {_NOW} ELSE process_started_at END,
  process_completed_at, CASE WHEN c AND b THEN NULL WHEN c THEN {_NEW} ELSE processor_job_id END,
  CASE WHEN c AND b THEN NULL WHEN c THEN 'Running' ELSE status END FROM c
UNION ALL SELECT 3, * FROM final
"""


def oracle_queries() -> dict[str, str]:
    """Job name to its SQL statement."""
    return {
        "pending_log_rows": PENDING_LOG_ROWS_SQL,
        "unblocked_hours": UNBLOCKED_HOURS_SQL,
        "run_distinct_hours": RUN_DISTINCT_HOURS_SQL,
        "ordered_run_hours": ORDERED_RUN_HOURS_SQL,
        "owned_running_hours": OWNED_RUNNING_HOURS_SQL,
        "lost_hours": LOST_HOURS_SQL,
        "log_claim": LOG_CLAIM_SQL,
        "log_start": LOG_START_SQL,
        "log_complete": LOG_COMPLETE_SQL,
        "log_release": LOG_RELEASE_SQL,
        "log_state_anomalies": LOG_STATE_ANOMALIES_SQL,
        "log_state_summary": LOG_STATE_SUMMARY_SQL,
        "run_progress_report": RUN_PROGRESS_REPORT_SQL,
        "stuck_hours_report": STUCK_HOURS_REPORT_SQL,
        "pending_hours_plan": PENDING_HOURS_PLAN_SQL,
        "slice_start_times": SLICE_START_TIMES_SQL,
        "hour_count_reconciliation": HOUR_COUNT_RECONCILIATION_SQL,
        "empty_claimed_hours": EMPTY_CLAIMED_HOURS_SQL,
        "stale_staged_runs": STALE_STAGED_RUNS_SQL,
        "late_event_report": LATE_EVENT_REPORT_SQL,
        "time_usec_mismatch": TIME_USEC_MISMATCH_SQL,
        "format_event_time": FORMAT_EVENT_TIME_SQL,
        "cast_bigint_columns": CAST_BIGINT_COLUMNS_SQL,
        "cast_int_columns": CAST_INT_COLUMNS_SQL,
        "cast_revenue_double": CAST_REVENUE_DOUBLE_SQL,
        "cast_loss_report": CAST_LOSS_REPORT_SQL,
        "duplicate_event_rows": DUPLICATE_EVENT_ROWS_SQL,
        "export_run_job_log": EXPORT_RUN_JOB_LOG_SQL,
        "export_until_idle": EXPORT_RUN_JOB_LOG_SQL,
        "export_partition_manifest": EXPORT_PARTITION_MANIFEST_SQL,
        "unexported_hours": UNEXPORTED_HOURS_SQL,
        "export_lag_report": EXPORT_LAG_REPORT_SQL,
        "check_extract_columns": CHECK_EXTRACT_COLUMNS_SQL,
        "export_dry_run": EXPORT_DRY_RUN_SQL,
        "recover_dead_runs": RECOVER_DEAD_RUNS_SQL,
        "export_log_versions": EXPORT_LOG_VERSIONS_SQL,
        "staged_rerun_diff": RERUN_DIFF_SQL,
        "restore_hours_from_staging": WHOLE_SLICES_SQL,
        "hourly_delivery_summary": HOURLY_DELIVERY_SQL,
        "reader_sessions": READER_SESSIONS_SQL,
        "line_item_frequency": LINE_ITEM_FREQUENCY_SQL,
        "page_revenue": PAGE_REVENUE_SQL,
        "erase_readers": ERASED_READERS_SQL,
    }
