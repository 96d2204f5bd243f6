import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.operators import joblog as L
from hourlake.operators.conform import conform
from hourlake.operators.hours import in_slices
from hourlake.plans.export import (
    WRITERS,
    CaptureWindow,
    export_pending,
    export_until_idle,
    find_log_version,
    find_started_log,
    write_conformed,
    write_isolated,
    write_log_version,
)
from hourlake.sources.tables import load_table

NOW = dt.datetime(2024, 4, 16, 9, 0)
RUN = "jr_" + "0" * 63 + "1"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_table(spark, sf001, "adlog"), load_table(spark, sf001, "export_job_log")


def _expected_slices(events, log):
    claimable = {(r[0], r[1]) for r in L.claimable_hours(log).collect()}
    blocked = {(r[0], r[1]) for r in L.blocked_hours(log).collect()}
    present = {(r[0], r[1]) for r in events.select("data_date", "data_hour").distinct().collect()}
    return sorted((claimable - blocked) & present)


def test_export_run(spark, tables, scratch, sf001):
    events, log = tables
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW)
    assert out.exported == _expected_slices(events, log)
    assert out.log.count() == log.count()
    counts = {(r[0], r[1]): r[1 + 2] for r in out.manifest.collect()}
    source = {(r[0], r[1]): r[2] for r in events.groupBy("data_date", "data_hour").count().collect()}
    assert counts == {s: source[s] for s in out.exported}
    paths = {r["path"] for r in out.manifest.collect()}
    assert all(p.startswith("date=2024-04-") and "/hour=" in p and "/hour=0" not in p[:-1] for p in paths)
    done = out.log.where(F.col("processor_job_id") == RUN)
    assert {r["status"] for r in done.collect()} == {"Done"}
    # The input log is untouched and the new version lives at its own path.
    assert out.log_path.endswith(f"run={RUN}")
    assert load_table(spark, sf001, "export_job_log").exceptAll(log).count() == 0


def test_hour_whose_rows_are_all_filtered_out_is_released(spark, tables, scratch):
    events, log = tables
    date, hour = _expected_slices(events, log)[0]
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW,
                         row_check=lambda rows: rows.where((F.col("date") != F.lit(date)) | (F.col("hour") != hour)))
    assert out.empty == [(date, hour)] and (date, hour) not in out.exported and out.exported
    assert out.manifest.count() == len(out.exported)
    row = out.log.where((F.col("data_date") == F.lit(date)) & (F.col("data_hour") == hour) & (F.col("processor_job_id") == RUN))
    assert row.count() == 0


def test_second_run_exports_nothing(spark, tables, scratch):
    events, log = tables
    runs = export_until_idle(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l",
                             first_run_id=RUN, now=NOW)
    assert len(runs) == 2 and runs[0].exported and not runs[1].exported
    cols = L.LOG_COLUMNS
    assert runs[1].log.select(*cols).exceptAll(runs[0].log.select(*cols)).count() == 0


def test_failed_slice_is_isolated_and_keeps_previous_content(spark, tables, scratch):
    events, log = tables
    target = _expected_slices(events, log)
    bad = target[len(target) // 2]
    root = f"{scratch}/t"
    # An earlier export of the slice that is about to fail.
    previous = conform(events.where(in_slices([bad])), keep=("data_date", "data_hour"))
    write_conformed(events.where(in_slices([bad])), root)
    before = spark.read.parquet(root).count()
    assert before == previous.count()

    def fail_bad_slice(df):
        # Made-up failure for the test: rows of one slice raise while being written.
        hit = in_slices([bad], S.PART_DATE, S.PART_HOUR)
        return df.where(F.when(hit, F.raise_error(F.lit("made-up failure"))).otherwise(F.lit(True)))

    out = export_pending(spark, events, log, output_root=root, log_root=f"{scratch}/l", run_id=RUN, now=NOW,
                         row_check=fail_bad_slice)
    assert out.failed == [bad] and bad not in out.exported and "made-up failure" in out.errors[bad]
    assert sorted(out.exported) == sorted(s for s in target if s != bad)
    kept = spark.read.parquet(root).where(in_slices([bad], S.PART_DATE, S.PART_HOUR))
    assert kept.count() == before
    bad_rows = out.log.where(in_slices([bad]) & L.is_claimable()).count()
    assert bad_rows == log.where(in_slices([bad]) & L.is_claimable()).count()


def test_empty_slice_is_released_never_done(spark, tables, scratch):
    events, _ = tables
    empty_day = dt.date(2024, 5, 1)
    log = spark.createDataFrame([(empty_day, 3, 50, None, None, None, None)], L.LOG_SCHEMA)
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW)
    assert out.exported == [] and out.empty == [(empty_day, 3)]
    assert [tuple(r) for r in out.log.collect()] == [(empty_day, 3, 50, None, None, None, None)]


def test_late_rows_replace_the_whole_hour(spark, tables, scratch):
    events, _ = tables
    slice_ = (dt.date(2024, 4, 12), 20)
    root = f"{scratch}/t"
    rows = events.where(in_slices([slice_]))
    n = rows.count()
    write_conformed(rows.unionAll(rows), root)  # an earlier, doubled export of the hour
    log = spark.createDataFrame([(slice_[0], slice_[1], 40, None, dt.datetime(2024, 4, 12, 22), None, None)], L.LOG_SCHEMA)
    out = export_pending(spark, events, log, output_root=root, log_root=f"{scratch}/l", run_id=RUN, now=NOW)
    assert out.exported == [slice_]
    assert spark.read.parquet(root).count() == n


def test_staged_export_matches_direct(spark, tables, scratch):
    events, log = tables
    a = export_pending(spark, events, log, output_root=f"{scratch}/a", log_root=f"{scratch}/la", run_id=RUN, now=NOW)
    b = export_pending(spark, events, log, output_root=f"{scratch}/b", log_root=f"{scratch}/lb", run_id=RUN, now=NOW,
                       stage_root=f"{scratch}/stage")
    ta, tb = spark.read.parquet(f"{scratch}/a"), spark.read.parquet(f"{scratch}/b")
    j = [F.to_json(F.struct(*ta.columns)).alias("j")]
    assert ta.count() == tb.count() and ta.select(*j).exceptAll(tb.select(*j)).count() == 0
    assert a.exported == b.exported
    staged = spark.read.parquet(f"{scratch}/stage")
    assert {r[0] for r in staged.select("job_run_id").distinct().collect()} == {RUN}


def test_capture_during_export(spark, tables, scratch):
    events, log = tables
    target = _expected_slices(events, log)
    day = target[-1][0]
    window = CaptureWindow(f"{scratch}/capture", day, 0, 23)
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW,
                         capture=window)
    captured = spark.read.parquet(f"{scratch}/capture")
    want = sum(r["rows"] for r in out.manifest.collect() if r["date"] == day)
    assert captured.count() == want and captured.schema["TIME"].dataType.simpleString() == "string"
    assert {r[0] for r in captured.select("job_run_id").distinct().collect()} == {RUN}
    # A capture that cannot be written never fails the export.
    blocker = f"{scratch}/blocker"
    open(blocker, "w").close()  # a file where the capture folder's parent should be
    bad = CaptureWindow(f"{blocker}/capture", day, 0, 23)
    again = export_pending(spark, events, log, output_root=f"{scratch}/t2", log_root=f"{scratch}/l2", run_id=RUN,
                           now=NOW, capture=bad)
    assert again.exported == out.exported


def test_unbalanced_write_keeps_every_row(spark, tables, scratch):
    events, _ = tables
    write_conformed(events, f"{scratch}/a")
    write_conformed(events, f"{scratch}/b", balance=False)
    a, b = spark.read.parquet(f"{scratch}/a"), spark.read.parquet(f"{scratch}/b")
    j = [F.to_json(F.struct(*a.columns)).alias("j")]
    assert a.count() == b.count() == events.count()
    assert a.select(*j).exceptAll(b.select(*j)).count() == 0


def test_many_hours_are_selected_in_seconds_with_a_date_filter_in_the_scan(spark, scratch):
    import datetime as dt
    import time

    first = dt.date(2020, 1, 1)
    slices = [(first + dt.timedelta(i // 24), i % 24) for i in range(40_000)]
    spark.range(200_000).selectExpr(
        "date_add(DATE'2020-01-01', CAST(id DIV 50 AS INT)) AS data_date", "CAST(id % 25 AS INT) AS data_hour"
    ).write.parquet(f"{scratch}/hours")
    began = time.monotonic()
    hit = spark.read.parquet(f"{scratch}/hours").where(in_slices(slices))
    plan = hit._jdf.queryExecution().executedPlan().toString()
    wanted = set(slices)
    want = sum((first + dt.timedelta(i // 50), i % 25) in wanted for i in range(200_000))
    assert hit.count() == want and time.monotonic() - began < 30
    assert "PushedFilters" in plan and "data_date" in plan.split("PushedFilters")[1]


def test_dry_run_predicts_the_run(spark, tables, scratch):
    from hourlake.operators.log_reports import export_dry_run

    events, log = tables
    plan = export_dry_run(log, events).collect()
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW)
    assert sorted((r[0], r[1]) for r in plan if r["action"] == "export") == out.exported
    assert sorted((r[0], r[1]) for r in plan if r["action"] != "export") == out.released


def test_missing_columns_fail_the_run_before_any_write(spark, tables, scratch):
    import os

    from hourlake.operators.conform import MissingColumnsError

    events, log = tables
    with pytest.raises(MissingColumnsError) as err:
        export_pending(spark, events.drop("CTMAP"), log, output_root=f"{scratch}/t", log_root=f"{scratch}/l",
                       run_id=RUN, now=NOW)
    assert err.value.missing == ["ctmap"]
    assert not os.path.exists(f"{scratch}/t") and not os.path.exists(f"{scratch}/l")
    with pytest.raises(ValueError):
        export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN,
                       now=NOW, variant="str")


def test_half_written_log_versions_are_passed_over(spark, tables, scratch):
    import os

    _, log = tables
    # Made-up leftovers of lost runs: one without any file moved, one without the mark of a complete table.
    os.makedirs(f"{scratch}/l/run=a/_temporary")
    log.limit(3).write.parquet(f"{scratch}/l/run=b")
    os.remove(f"{scratch}/l/run=b/_SUCCESS")
    for run in ("a", "b"):
        assert find_log_version(spark, f"{scratch}/l", run) is None
        path = write_log_version(log, f"{scratch}/l", run)
        assert find_log_version(spark, f"{scratch}/l", run) == path and spark.read.parquet(path).count() == log.count()
        with pytest.raises(FileExistsError):
            write_log_version(log, f"{scratch}/l", run)


def test_run_stopped_while_writing_resumes_from_its_started_log(spark, tables, scratch, monkeypatch):
    events, log = tables
    target = _expected_slices(events, log)
    places = dict(output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id=RUN, now=NOW)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("hourlake.plans.export.write_isolated", stop)
        with pytest.raises(KeyboardInterrupt):
            export_pending(spark, events, log, **places)
    assert find_log_version(spark, f"{scratch}/l", RUN) is None
    started = spark.read.parquet(find_started_log(spark, f"{scratch}/l", RUN))
    running = L.owned_running_hours(L.run_hours(started, RUN), started, RUN)
    assert sorted((r[0], r[1]) for r in running.collect()) == target
    # A notice that arrives meanwhile waits for the next run; an hour that the run completed is not redone.
    late = spark.createDataFrame([(target[0][0], target[0][1], 77, None, None, None, None)], L.LOG_SCHEMA)
    finished = in_slices([target[-1]]) & L.owned_by(RUN)
    partly = started.withColumn("status", F.when(finished, "Done").otherwise(F.col("status")))
    out = export_pending(spark, events, partly.unionByName(late), resume=True, **places)
    assert out.exported == target[:-1]
    assert out.log.where("row_count = 77 AND processor_job_id IS NULL AND status IS NULL").count() == 1


def test_many_failing_hours_use_few_threads():
    import threading

    slices = [(dt.date(2024, 1, 1) + dt.timedelta(i // 24), i % 24) for i in range(720)]
    most, before = [0], threading.active_count()

    def write(batch):
        most[0] = max(most[0], threading.active_count() - before)
        if any(hour != 5 for _, hour in batch):
            raise ValueError("made-up failure")

    errors = {}
    written, failed = write_isolated(write, slices, errors)
    assert written == [s for s in slices if s[1] == 5] and failed == [s for s in slices if s[1] != 5]
    assert set(errors) == set(failed) and most[0] <= WRITERS


def test_staged_export_takes_run_ids_that_folder_names_escape(spark, tables, scratch):
    events, log = tables
    out = export_pending(spark, events, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l",
                         run_id="manual__2024-04-16T09:00:00", now=NOW, stage_root=f"{scratch}/stage")
    assert out.exported == _expected_slices(events, log)
