import datetime as dt

from pyspark.sql import functions as F

from hourlake.operators import joblog as L
from hourlake.plans.export import find_failed_hours
from hourlake.sources.tables import load_table
from hourlake.streaming.load_notices import NoticeExporter, batch_run_id, stream_export_notices

NOW = dt.datetime(2024, 4, 16, 9, 0)


def test_notice_stream_exports_each_batch_once(spark, sf001, scratch):
    events = load_table(spark, sf001, "adlog")
    log = load_table(spark, sf001, "export_job_log")
    notices = f"{scratch}/notices"
    base = spark.createDataFrame([], L.LOG_SCHEMA)
    exporter = NoticeExporter(spark, events, base, output_root=f"{scratch}/t", log_root=f"{scratch}/l",
                              stream_name="test", now=NOW)
    # Load notices arrive in two drops; the stream picks up each.
    for part in ("data_date < '2024-04-12'", "data_date >= '2024-04-12'"):
        log.where(part).write.mode("append").parquet(notices)
        q = stream_export_notices(spark, notices, exporter, f"{scratch}/ck", file_glob="*.parquet")
        q.awaitTermination()
    assert len(exporter.outcomes) == 2
    final = exporter.outcomes[-1].log
    assert final.count() == log.count()
    exported = {s for o in exporter.outcomes for s in o.exported}
    blocked = {(r[0], r[1]) for r in L.blocked_hours(log).collect()}
    assert exported and not exported & blocked
    runs = len(exporter.outcomes)
    exporter(log.limit(1), 0)  # a replayed batch is skipped
    assert len(exporter.outcomes) == runs


def test_notice_exporter_lists_events_afresh_for_each_batch(spark, sf001, scratch):
    events_dir = f"{scratch}/events"
    ev = load_table(spark, sf001, "adlog")
    log = load_table(spark, sf001, "export_job_log")
    hour = (dt.date(2024, 4, 12), 20)
    ev.where("data_date = '2024-04-12' AND data_hour = 19").write.parquet(events_dir)
    exporter = NoticeExporter(spark, lambda: spark.read.parquet(events_dir), spark.createDataFrame([], L.LOG_SCHEMA),
                              output_root=f"{scratch}/t", log_root=f"{scratch}/l", stream_name="fresh", now=NOW)
    # The hour's rows land after the exporter was set up, then its notice arrives.
    ev.where("data_date = '2024-04-12' AND data_hour = 20").write.mode("append").parquet(events_dir)
    notice = spark.createDataFrame([(hour[0], hour[1], 50, None, None, None, None)], L.LOG_SCHEMA)
    exporter(notice, 0)
    assert exporter.outcomes[-1].exported == [hour]


def test_failed_hours_of_every_batch_stay_readable(spark, sf001, scratch):
    events = load_table(spark, sf001, "adlog").where("data_date = '2024-04-12' AND data_hour IN (19, 20)")
    # The error is made up for the test.
    broken = events.withColumn("KEYPART", F.when(F.col("data_hour") == 19, F.raise_error(F.lit("unreadable row")))
                               .otherwise(F.col("KEYPART")).cast(events.schema["KEYPART"].dataType))
    exporter = NoticeExporter(spark, broken, spark.createDataFrame([], L.LOG_SCHEMA), output_root=f"{scratch}/t",
                              log_root=f"{scratch}/l", stream_name="failing", now=NOW, keep_outcomes=1)
    for batch, (hour, rows) in enumerate([(19, broken), (20, events)]):
        notice = [(dt.date(2024, 4, 12), hour, 50, None, None, None, None)]
        exporter.events = rows
        exporter(spark.createDataFrame(notice, L.LOG_SCHEMA), batch)
    stored = [spark.read.parquet(find_failed_hours(spark, f"{scratch}/l", batch_run_id("failing", b))) for b in (0, 1)]
    first = stored[0].collect()
    assert [(r.data_date, r.data_hour) for r in first] == [(dt.date(2024, 4, 12), 19)] and first[0].error
    assert stored[1].count() == 0
