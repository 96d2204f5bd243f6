import re
from collections import Counter

from pyspark.sql import functions as F

from hourlake.functions import parse_json_list, parse_json_multimap
from hourlake.operators import quality as Q
from hourlake.sources.tables import load_table


def test_duplicates_match_full_row_grouping(spark, odd):
    ev = load_table(spark, odd, "adlog")
    got = Q.duplicate_rows(ev)
    brute = ev.groupBy(*ev.columns).count().where("count > 1").select("KEYPART", "data_date", "data_hour", "TIME", F.col("count").alias("copies"))
    assert got.count() == brute.count() > 0
    assert got.exceptAll(brute).count() == 0


def test_duplicates_are_the_same_without_a_broadcast(spark, odd):
    ev = load_table(spark, odd, "adlog")
    a = Q.duplicate_rows(ev).collect()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = Q.duplicate_rows(ev).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert a and Counter(a) == Counter(b)


def test_duplicates_treat_nulls_as_equal_and_positions_apart(spark):
    # Made-up rows: (a, null) and (null, a) must not be taken for each other.
    df = spark.createDataFrame(
        [("k", "a", None), ("k", None, "a"), ("k", "a", None), ("k", None, None), ("k", None, None)],
        "KEYPART string, x string, y string",
    ).withColumn("data_date", F.lit("2024-04-10").cast("date")).withColumn("data_hour", F.lit(1)).withColumn("TIME", F.lit(None).cast("timestamp_ntz"))
    got = sorted(r["copies"] for r in Q.duplicate_rows(df).collect())
    assert got == [2, 2]
    # Null slice keys still match each other.
    nulls = df.withColumn("data_date", F.lit(None).cast("date"))
    assert sorted(r["copies"] for r in Q.duplicate_rows(nulls).collect()) == [2, 2]


def test_duplicates_are_found_without_shuffling_whole_rows(spark, odd, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        Q.duplicate_rows(load_table(spark, odd, "adlog")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert shuffled and max(map(int, shuffled)) < 10


def test_duplicates_compare_floats_and_lists_by_value(spark):
    rows = [("k", 0.0, ["a, b"]), ("k", -0.0, ["a, b"]), ("k", 0.0, ["a", "b"]), ("k", float("nan"), None), ("k", float("nan"), None)]
    df = spark.createDataFrame(rows, "KEYPART string, x double, y array<string>")
    assert [r["copies"] for r in Q.duplicate_rows(df, ("KEYPART",)).collect()] == [2, 2]


def test_ctmap_inventory_matches_python_count(spark, odd):
    ev = load_table(spark, odd, "adlog")
    maps = ev.select(F.map_entries(parse_json_multimap(F.col("CTMAP"))).alias("e")).collect()
    rows, nulls = Counter(), Counter()
    for r in maps:
        if r["e"] is None:
            continue
        keys = {k for k, _ in r["e"]}
        rows.update(keys)
        nulls.update({k for k, v in r["e"] if v is None})
    got = {r["key"]: (r["rows"], r["null_lists"]) for r in Q.ctmap_key_inventory(ev).collect()}
    assert got == {k: (rows[k], nulls[k]) for k in rows}


def test_json_losses_match_direct_count(spark, odd):
    ev = load_table(spark, odd, "adlog")
    got = {(r[0], r[1], r[2]): r[3] for r in Q.json_parse_losses(ev).collect()}
    pairs = ev.select("data_date", "data_hour", "AMP", parse_json_list(F.col("AMP")).alias("p"), "CTMAP",
                      parse_json_multimap(F.col("CTMAP")).alias("m")).collect()
    amp, ctmap = Counter(), Counter()
    for r in pairs:
        if r["AMP"] is not None and r["p"] is None:
            amp[(r[0], r[1])] += 1
        if r["CTMAP"] is not None and r["m"] is None:
            ctmap[(r[0], r[1])] += 1
    assert {k[:2]: v for k, v in got.items() if k[2] == "amp"} == dict(amp)
    assert {k[:2]: v for k, v in got.items() if k[2] == "ctmap"} == dict(ctmap)
    assert all(v > 0 for v in got.values())


def test_variant_diff_lists_lost_maps(spark, odd):
    staged = load_table(spark, odd, "adlog_staged")
    got = Q.ctmap_variant_diff(staged)
    assert got.columns == ["KeyPart", "date", "hour", "job_run_id", "ctmap_text"]
    want = staged.where(F.col("CTMAP").isNotNull() & parse_json_multimap(F.col("CTMAP")).isNull())
    assert got.count() == want.count() > 0


def test_stale_staged_runs(spark, odd):
    staged = load_table(spark, odd, "adlog_staged")
    got = Q.stale_staged_runs(staged).collect()
    runs = staged.groupBy("date", "hour").agg(F.countDistinct("job_run_id").alias("n"), F.count("*").alias("rows"))
    want = {(r[0], r[1]): (r["n"], r["rows"]) for r in runs.where("n >= 2").collect()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_time_reports_ignore_the_session_zone(spark):
    import datetime as dt

    # Made-up rows timed inside the session zone's daylight-saving gap.
    t = dt.datetime(2024, 3, 10, 2, 30, 0, 250000)
    micros = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 250000
    from decimal import Decimal

    rows = [("k1", t, Decimal(micros), dt.date(2024, 3, 10), 3), ("k2", t, Decimal(micros + 5), dt.date(2024, 3, 10), 3)]
    df = spark.createDataFrame(rows, "KEYPART string, TIME timestamp_ntz, TIMEUSEC2 decimal(38,0), data_date date, data_hour int")
    got = [(r["KEYPART"], r["diff_us"]) for r in Q.time_usec_mismatch(df).collect()]
    assert got == [("k2", 5)]
    late = Q.late_event_report(df).first()
    assert (late["late_rows"], late["max_late_seconds"]) == (2, 1799)


def test_time_difference_of_numbers_beyond_bigint_is_null(spark):
    from hourlake.operators.quality import time_usec_mismatch

    rows = spark.sql(
        "SELECT 'k' AS KEYPART, DATE'2024-04-08' AS data_date, 1 AS data_hour, TIMESTAMP_NTZ'1970-01-01 00:00:01' AS TIME, "
        "CAST(v AS DECIMAL(38,0)) AS TIMEUSEC2 FROM VALUES ('1000005'), ('99999999999999999999'), "
        "('-99999999999999999999999999999999999999') AS t(v)"
    )
    found = sorted((r.TimeUsec2 or 0, r.diff_us or 0) for r in time_usec_mismatch(rows).collect())
    assert found == [(0, 0), (0, 0), (1000005, 5)]
