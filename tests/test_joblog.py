import datetime as dt

from hourlake.operators import joblog as L
from hourlake.operators import log_reports as R

# The job-log rows and run ids in these tests are made up for the tests.
D = dt.date(2024, 4, 10)
T0 = dt.datetime(2024, 4, 10, 5, 0)
NOW = dt.datetime(2024, 4, 16, 9, 0)
ME, OTHER = "jr_me", "jr_other"


def log_df(spark, rows):
    return spark.createDataFrame(rows, L.LOG_SCHEMA)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_claim_is_per_row_and_strict(spark):
    rows = [
        (D, 1, 10, None, None, None, None),
        (D, 1, 11, None, None, None, None),
        (D, 1, None, None, None, None, None),
        (D, 2, 6, None, None, None, None),
        (D, 2, 6, None, None, None, None),
        (D, 3, 50, None, None, OTHER, None),  # owner without a start time
        (D, 4, 50, T0, None, None, None),  # start time without an owner
        (D, 5, 50, None, T0, None, "Done"),  # status is ignored
    ]
    pending = as_set(L.pending_rows(log_df(spark, rows)))
    assert pending == sorted([(D, 1, 11, None, None, None, None), (D, 5, 50, None, T0, None, "Done")])
    claimed = L.claim(log_df(spark, rows), ME, NOW)
    assert claimed.count() == len(rows)
    mine = as_set(claimed.where(L.owned_by(ME)))
    assert mine == sorted([(D, 1, 11, NOW, None, ME, "Started"), (D, 5, 50, NOW, T0, ME, "Started")])


def test_blocking_rules(spark):
    rows = [
        (D, 1, 20, T0, None, OTHER, "Running"),  # blocks
        (D, 2, 20, T0, T0, OTHER, "Running"),  # completed: does not block
        (D, 3, 20, T0, None, OTHER, "running"),  # other spelling: does not block
        (D, 4, 20, T0, None, OTHER, "Started"),
        (D, 5, 20, None, None, OTHER, "Running"),  # no start time
    ]
    log = log_df(spark, rows)
    hours = spark.createDataFrame([(D, h) for h in range(1, 6)], "data_date date, data_hour int")
    assert as_set(L.unblocked_hours(hours, log)) == [(D, 2), (D, 3), (D, 4), (D, 5)]


def test_transitions_touch_only_the_runs_rows(spark):
    rows = [
        (D, 1, 20, NOW, None, ME, "Started"),
        (D, 1, 20, T0, None, OTHER, "Started"),
        (D, 2, 20, NOW, None, ME, "Started"),
        (D, 2, 30, T0, None, OTHER, "Running"),  # blocks hour 2
        (D, 3, 20, T0, T0, ME, "Done"),
    ]
    log = log_df(spark, rows)
    hours = L.run_hours(log, ME)
    assert as_set(hours) == [(D, 1), (D, 2), (D, 3)]
    started = L.start(log, ME, hours, NOW)
    assert as_set(started) == sorted([
        (D, 1, 20, NOW, None, ME, "Running"),
        (D, 1, 20, T0, None, OTHER, "Started"),
        (D, 2, 20, NOW, None, ME, "Started"),
        (D, 2, 30, T0, None, OTHER, "Running"),
        (D, 3, 20, NOW, T0, ME, "Running"),
    ])
    assert as_set(L.owned_running_hours(hours, started, ME)) == [(D, 1), (D, 3)]
    assert as_set(L.lost_hours(hours, started, ME)) == [(D, 2)]
    released = L.release(started, ME, L.lost_hours(hours, started, ME))
    assert (D, 2, 20, None, None, None, None) in as_set(released)
    done = L.complete(released, ME, L.owned_running_hours(hours, started, ME), NOW)
    assert (D, 1, 20, NOW, NOW, ME, "Done") in as_set(done)
    assert (D, 1, 20, T0, None, OTHER, "Started") in as_set(done)
    assert done.count() == len(rows)


def test_release_keeps_completion_time(spark):
    log = log_df(spark, [(D, 1, 20, T0, T0, ME, "Running")])
    out = L.release(log, ME, L.run_hours(log, ME))
    assert as_set(out) == [(D, 1, 20, None, T0, None, None)]


def test_own_stuck_row_blocks_unless_resuming(spark):
    log = log_df(spark, [(D, 1, 20, T0, None, ME, "Running"), (D, 1, 20, T0, None, ME, "Started")])
    hours = L.run_hours(log, ME)
    assert as_set(L.start(log, ME, hours, NOW).where("status = 'Running'")) == [(D, 1, 20, T0, None, ME, "Running")]
    resumed = L.start(log, ME, hours, NOW, exempt_own=True)
    assert {r["status"] for r in resumed.collect()} == {"Running"}


def test_order_and_plan(spark):
    rows = [(D, 10, 20, None, None, None, None), (D, 9, 20, None, None, None, None),
            (D, 9, 20, None, None, None, None), (D, 11, 5, None, None, None, None),
            (D, 10, 20, T0, None, OTHER, "Running")]
    log = log_df(spark, rows)
    plan = as_set(R.pending_hours_plan(log))
    assert plan == [(D, 9, 2, 40, False, 1), (D, 10, 1, 20, True, 2)]
    claimed = L.claim(log, ME, NOW)
    assert as_set(L.ordered_run_hours(claimed, ME)) == [(D, 9, 1), (D, 10, 2)]


def test_state_reports(spark):
    rows = [
        (D, 1, 20, None, None, None, None),
        (D, 1, 20, None, T0, None, None),  # released, completion kept: valid
        (D, 2, 20, T0, None, ME, "running"),  # hand edit
        (D, 3, 20, None, None, ME, "Started"),  # owner without start
        (D, 4, 20, T0, T0, ME, "Running"),  # valid
        (D, 5, 20, T0, None, ME, "Done"),  # done without completion
    ]
    log = log_df(spark, rows)
    assert [r["data_hour"] for r in R.log_state_anomalies(log).orderBy("data_hour").collect()] == [2, 3, 5]
    summary = {r["status"]: tuple(r)[1:] for r in R.log_state_summary(log).collect()}
    assert summary[None] == (2, 0, 0, 1) and summary["running"] == (1, 1, 1, 0)
    progress = R.run_progress_report(log).first()
    assert tuple(progress) == (ME, 4, 1, 1, 1, 1, T0, T0)


def test_update_log_dispatches_and_rejects_unknown(spark):
    import pytest

    log = log_df(spark, [(D, 1, 20, None, None, None, None), (D, 2, 20, T0, None, ME, "Started")])
    assert as_set(L.update_log(log, "claim", ME, now=NOW)) == as_set(L.claim(log, ME, NOW))
    for name, fn in (("start", L.start), ("complete", L.complete)):
        assert as_set(L.update_log(log, name, ME, now=NOW)) == as_set(fn(log, ME, L.run_hours(log, ME), NOW))
    assert as_set(L.update_log(log, "release", ME)) == as_set(L.release(log, ME, L.run_hours(log, ME)))
    with pytest.raises(ValueError):
        L.update_log(log, "finish", ME)
