import datetime as dt
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from hourlake.sources.lake import _dealt_over_files, capture_raw, file_manifest, overwrite_hours, partition_manifest, stored_row_bytes, write_sized
from hourlake.sources.tables import load_table
from hourlake.sources.warehouse import ParquetWarehouse, sql_over_view


def _files(root):
    return sorted(glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True))


def test_overwrite_replaces_only_given_hours(spark, sf001, scratch):
    ev = load_table(spark, sf001, "adlog").select("KEYPART", "data_date", "data_hour")
    root = f"{scratch}/t"
    overwrite_hours(ev, root, "data_date", "data_hour")
    before = _files(root)
    one = ev.where((F.col("data_date") == dt.date(2024, 4, 9)) & (F.col("data_hour") == 5))
    overwrite_hours(one, root, "data_date", "data_hour")
    overwrite_hours(one, root, "data_date", "data_hour")  # rerun: same result
    after = _files(root)
    changed = set(before) ^ set(after)
    assert changed and all("date=2024-04-09/hour=5/" in f for f in changed)
    assert spark.read.parquet(root).count() == ev.count()
    man = {r["path"]: r["rows"] for r in partition_manifest(spark, root).collect()}
    assert man["date=2024-04-09/hour=5"] == one.count()


def test_capture_window_is_inclusive(spark, sf001, scratch):
    staged = load_table(spark, sf001, "adlog_staged")
    capture_raw(staged, f"{scratch}/c", dt.date(2024, 4, 12), 19, 22)
    got = spark.read.parquet(f"{scratch}/c")
    assert sorted({r[0] for r in got.select("hour").distinct().collect()}) == [19, 20, 21, 22]
    want = staged.where((F.col("date") == dt.date(2024, 4, 12)) & F.col("hour").between(19, 22))
    assert got.count() == want.count()


def test_write_sized_caps_files_without_changing_rows(spark, sf001, scratch):
    staged = load_table(spark, sf001, "adlog_staged")
    cap = write_sized(staged, f"{scratch}/s", target_bytes=200_000)
    back = spark.read.parquet(f"{scratch}/s")
    assert cap > 0
    per_file = back.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= cap
    cols = staged.columns
    j = [F.to_json(F.struct(*cols)).alias("j")]
    assert back.select(*j).exceptAll(staged.select(*j)).count() == 0
    assert staged.select(*j).exceptAll(back.select(*j)).count() == 0


def test_sized_files_shuffle_the_rows_once(spark, sf001, capsys):
    staged = load_table(spark, sf001, "adlog_staged")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _dealt_over_files(staged, ("date", "hour", "job_run_id"), 100).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert sum(n > 100 for n in shuffled) == 1


def test_large_slice_is_written_in_nearly_full_files(spark, large, scratch):
    path = f"{large}/adlog_staged.parquet"
    rows = spark.read.parquet(path).withColumns({"date": F.lit("2024-04-12").cast("date"), "hour": F.lit(20), "job_run_id": F.lit("jr_a")})
    target = os.path.getsize(path) // 5
    write_sized(rows, f"{scratch}/s", target_bytes=target)
    files = file_manifest(spark, f"{scratch}/s").collect()
    assert sum(r["rows"] for r in files) == rows.count()
    sizes = sorted(r["file_size"] / target for r in files)
    # Files this small spend over a third more on repeated dictionaries than their large source.
    assert len(sizes) <= 9 and 0.6 <= sizes[len(sizes) // 2] and sizes[-1] <= 1.4, sizes


def test_stored_row_bytes_covers_whole_files_and_rows_without_files(spark, large):
    path = f"{large}/adlog_staged.parquet"
    rows = spark.read.parquet(path)
    want = os.path.getsize(path) / rows.count()
    assert abs(stored_row_bytes(rows.select("KEYPART", "hour")) - want) < 1
    assert stored_row_bytes(spark.createDataFrame([("abc", 1), (None, 2)], "t string, n int")) == 5.5
    assert stored_row_bytes(spark.createDataFrame([], "t string")) == 0


def test_sql_over_view_binds_parameters(spark, sf001):
    staged = load_table(spark, sf001, "adlog_staged")
    out = sql_over_view(spark, staged, "s", "SELECT count(*) AS n FROM s WHERE hour = :h", {"h": 20})
    assert out.first()["n"] == staged.where("hour = 20").count()
    wh = ParquetWarehouse(spark, sf001, ["export_job_log"])
    assert wh.query("SELECT count(*) AS n FROM export_job_log").first()["n"] == 211
