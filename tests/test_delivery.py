import glob
import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourlake import jobs
from hourlake.functions import parse_json_list
from hourlake.operators.delivery import hourly_delivery, targeting_values
from hourlake.operators.hours import in_slices
from hourlake.plans.export import write_conformed
from hourlake.plans import upkeep
from hourlake.plans.upkeep import erase_readers, refresh_delivery
from hourlake.sources.tables import load_table


def files(root):
    """Data files of a table by partition folder, with their content's age."""
    found = defaultdict(set)
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        found[os.path.relpath(os.path.dirname(path), root)].add((os.path.basename(path), os.stat(path).st_mtime_ns))
    return found


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def events(spark, odd):
    return load_table(spark, odd, "adlog")


def test_restated_hour_replaces_only_its_own_rows(spark, events, scratch):
    first, second = sorted((r[0], r[1]) for r in events.select("data_date", "data_hour").distinct().collect())[:2]
    whole = refresh_delivery(events, scratch)
    assert rows(whole) == rows(hourly_delivery(events))
    before = files(scratch)
    # The first hour gains its rows once more, the second loses all.
    late = events.unionByName(events.where(in_slices([first]))).where(~in_slices([second]))
    again = refresh_delivery(late, scratch, [first, second])
    assert rows(again) == rows(hourly_delivery(late))
    changed = {f for f in before if files(scratch)[f] != before[f]}
    assert changed == {f"date={d}/hour={h}" for d, h in (first, second)}


def test_targeting_values_count_once_per_row(spark, odd, events):
    counters = events.select("CTMAP", "IMPRESSIONS", "VIEWABLE", "REVENUE")
    parsed = jobs.parse_ctmap(spark, odd)
    # Python dicts lose repeated keys, so the maps come as lists of entries.
    maps = counters.select(F.map_entries(F.from_json("CTMAP", parsed.schema["ctmap"].dataType)), "IMPRESSIONS", "VIEWABLE", "REVENUE")
    want = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for entries, impressions, viewable, revenue in maps.collect():
        for pair in {(e.key, v) for e in entries or [] for v in e.value or [] if v is not None}:
            sums = want[pair]
            for i, n in enumerate((1, impressions, viewable, revenue)):
                sums[i] += n or 0
    got = {(r.key, r.value): [r.requests, r.impressions, r.viewable, r.revenue] for r in jobs.targeting_value_report(spark, odd).collect()}
    assert got == want and len(got) > 20


def test_repeated_keys_and_values_of_one_map(spark, events):
    text = '{"pos": ["top", "top", null], "Pos": ["top"], "pos": ["top", "low"], "none": null, "empty": []}'
    one = events.limit(1).withColumns({"CTMAP": F.lit(text), "IMPRESSIONS": F.lit(None).cast("decimal(38,0)")})
    got = {(r.key, r.value): (r.requests, r.impressions) for r in targeting_values(one).collect()}
    assert got == {("pos", "top"): (1, 0), ("Pos", "top"): (1, 0), ("pos", "low"): (1, 0)}


def test_experiment_groups(spark, odd, events):
    money, groups = defaultdict(Decimal), defaultdict(set)
    for sess, revenue, seen in events.where("SESS IS NOT NULL").select("SESS", "REVENUE", parse_json_list(F.col("ABGROUP"))).collect():
        money[sess] += revenue or 0
        groups[sess] |= {g for g in seen or [] if g is not None}
    want = defaultdict(list)
    for sess, seen in groups.items():
        if seen:
            want[min(seen) if len(seen) == 1 else None].append(float(money[sess]))
    got = {r.ab_group: r for r in jobs.ab_test_report(spark, odd).collect()}
    assert set(got) == set(want)
    for group, values in want.items():
        assert got[group].sessions == len(values) and got[group].mean_revenue == pytest.approx(statistics.mean(values))
        error = statistics.stdev(values) / len(values) ** 0.5 if len(values) > 1 else None
        assert got[group].standard_error == (None if error is None else pytest.approx(error))


def test_segment_overlap(spark, odd, events):
    readers = defaultdict(set)
    for user, segments in events.where("USERID IS NOT NULL").select("USERID", parse_json_list(F.col("AUDIENCESEGMENTIDS"))).collect():
        for segment in segments or []:
            if segment is not None:
                readers[segment].add(user)
    want = {
        (a, b, len(readers[a]), len(readers[b]), len(readers[a] & readers[b]), len(readers[a] & readers[b]) / len(readers[a] | readers[b]))
        for a in readers for b in readers if a < b and readers[a] & readers[b]
    }
    got = [tuple(r) for r in jobs.segment_overlap(spark, odd).collect()]
    assert len(got) == len(want) > 20 and set(got) == want


def test_erasing_rewrites_only_hours_with_the_readers(spark, events, scratch):
    table = write_conformed(events, scratch)
    slices = [r for r in table.groupBy("date", "hour").agg(F.count("*").alias("n"), F.max("UserId").alias("reader")).collect() if r.reader]
    day, hour = slices[0].date, slices[0].hour
    in_hour = (F.col("date") == day) & (F.col("hour") == hour)
    table = write_conformed(  # an hour of one reader only
        events.where(in_slices([(day, hour)])).withColumn("USERID", F.lit("only here")), scratch)
    asked = spark.createDataFrame([("only here",), (slices[1].reader,), (None,)], "USERID string")
    hit = {(r[0], r[1]) for r in table.join(asked, "USERID").select("date", "hour").collect()}
    before = files(scratch)
    got = {(r.data_date, r.data_hour): (r.erased_rows, r.kept_rows) for r in erase_readers(table, scratch, asked).collect()}
    assert got[day, hour] == (next(s.n for s in slices if (s.date, s.hour) == (day, hour)), 0)
    assert sum(map(sum, got.values())) == events.count() and {s for s, n in got.items() if n[0]} == hit
    after = files(scratch)
    assert {f for f in before if before[f] != after[f]} == {f"date={d}/hour={h}" for d, h in hit}
    left = spark.read.schema(table.schema).parquet(scratch)
    assert left.join(asked, "USERID").count() == 0 and left.where(in_hour).count() == 0
    assert all(r.erased_rows == 0 for r in erase_readers(left, scratch, asked).collect()) and files(scratch) == after


def test_readers_are_erased_a_few_hours_at_a_time_without_shuffling_the_table(spark, events, scratch, monkeypatch):
    table = write_conformed(events, scratch)
    # The list comes from the table that changes, and holds the readers of every third hour.
    asked = table.where("hour % 3 = 0").select("USERID")
    gone = {r[0] for r in asked.collect()} - {None}
    want = sorted(str(r) for r in table.select("date", "hour", "KeyPart", "UserId").collect() if r.UserId not in gone)
    plans, write = [], upkeep.overwrite_partitions

    def watched(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert kwargs == {"balance": False}
        write(df, *args, **kwargs)

    monkeypatch.setattr(upkeep, "overwrite_partitions", watched)
    monkeypatch.setattr(upkeep, "ERASED_AT_ONCE", 20)
    erased = erase_readers(table, scratch, asked)
    left = spark.read.schema(table.schema).parquet(scratch).select("date", "hour", "KeyPart", "UserId")
    assert sorted(str(r) for r in left.collect()) == want
    assert erased.agg(F.sum("erased_rows")).first()[0] == events.count() - len(want) > 0
    assert len(plans) > 1 and any("BroadcastHashJoin" in p and "LeftAnti" in p for p in plans)
