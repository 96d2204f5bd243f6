"""Property tests: casts against Python arithmetic, transitions against their invariants."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from hourlake.functions import to_bigint, to_int
from hourlake.operators import joblog as L

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BIG_MIN, BIG_MAX = -(2**63), 2**63 - 1


def _truncated(d: Decimal, lo: int, hi: int):
    v = int(d)  # int() truncates toward zero
    return v if lo <= v <= hi else None


@SETTINGS
@given(st.lists(st.decimals(min_value=-(10**20), max_value=10**20, places=3, allow_nan=False), min_size=1, max_size=40))
def test_casts_truncate_and_null_out_of_range(spark, values):
    df = spark.createDataFrame([(v, str(v)) for v in values],
                               StructType([StructField("d", DecimalType(38, 3)), StructField("s", StringType())]))
    rows = df.select(to_int(F.col("d")), to_bigint(F.col("d")), to_int(F.col("s"), StringType()),
                     to_bigint(F.col("s"), StringType())).collect()
    for v, r in zip(values, rows):
        assert r[0] == _truncated(v, INT_MIN, INT_MAX)
        assert r[1] == _truncated(v, BIG_MIN, BIG_MAX)
        assert r[2] == _truncated(v, INT_MIN, INT_MAX)
        assert r[3] == _truncated(v, BIG_MIN, BIG_MAX)


RUNS = ["jr_a", "jr_b", None]
STATUSES = [None, "Started", "Running", "Done", "running"]
T = dt.datetime(2024, 4, 10, 1)
log_rows = st.lists(
    st.tuples(
        st.sampled_from([dt.date(2024, 4, 10), dt.date(2024, 4, 11)]),
        st.integers(0, 3),
        st.sampled_from([None, T]),
        st.sampled_from([None, T]),
        st.sampled_from(RUNS),
        st.sampled_from(STATUSES),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(log_rows)
def test_transitions_keep_rows_and_other_runs(spark, rows):
    # row_count doubles as a row id: unique, and above 10 for most rows.
    rows = [(d, h, i + 5, s, c, o, st_) for i, (d, h, s, c, o, st_) in enumerate(rows)]
    log = spark.createDataFrame(rows, L.LOG_SCHEMA)
    now = dt.datetime(2024, 4, 16, 9)
    claimed = L.claim(log, "jr_a", now)
    before = {r[2]: tuple(r) for r in claimed.collect()}
    hours = L.run_hours(claimed, "jr_a")
    for v in (L.start(claimed, "jr_a", hours, now), L.complete(claimed, "jr_a", hours, now),
              L.release(claimed, "jr_a", hours)):
        after = {r[2]: tuple(r) for r in v.collect()}
        assert v.count() == len(rows) and after.keys() == before.keys()
        for rid, row in before.items():
            if row[5] != "jr_a":
                assert after[rid] == row
            assert after[rid][:3] == row[:3]


@SETTINGS
@given(log_rows, st.data())
def test_fused_close_equals_composed_transitions(spark, rows, data):
    rows = [(d, h, i + 5, s, c, o, st_) for i, (d, h, s, c, o, st_) in enumerate(rows)]
    log = spark.createDataFrame(rows, L.LOG_SCHEMA)
    now = dt.datetime(2024, 4, 16, 9)
    claimed = L.claim(log, "jr_a", now)
    mine = sorted({(r[0], r[1]) for r in claimed.where(L.owned_by("jr_a")).collect()})
    blocked = {(r[0], r[1]) for r in L.blocked_hours(claimed).collect()}
    free = [s for s in mine if s not in blocked]  # an export starts only unblocked slices
    runnable = sorted(data.draw(st.sets(st.sampled_from(free))) if free else [])
    written = sorted(data.draw(st.sets(st.sampled_from(runnable))) if runnable else [])
    released = sorted(set(mine) - set(written))
    schema = "data_date date, data_hour int"
    composed = L.settle(
        L.start(claimed, "jr_a", spark.createDataFrame(runnable, schema), now),
        "jr_a", spark.createDataFrame(written, schema), spark.createDataFrame(released, schema), now,
    ) if runnable else L.settle(claimed, "jr_a", spark.createDataFrame(written, schema),
                                spark.createDataFrame(released, schema), now)
    fused = L.close_run(log, "jr_a", now, runnable, written, released)
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, composed.collect()))


SLICES = [(dt.date(2024, 4, d), h) for d in (8, 12, 14) for h in (0, 5, 19, 20, 23)] + [(dt.date(2030, 1, 1), 3)]


@SETTINGS
@given(st.lists(st.sampled_from(SLICES), max_size=12))
def test_hour_selection_matches_counts_and_never_repeats_rows(spark, sf001, listed):
    from hourlake.operators.hours import select_hours
    from hourlake.sources.tables import load_table

    ev = load_table(spark, sf001, "adlog")
    counts = {(r[0], r[1]): r[2] for r in ev.groupBy("data_date", "data_hour").count().collect()}
    assert select_hours(ev, listed).count() == sum(counts.get(s, 0) for s in set(listed))
