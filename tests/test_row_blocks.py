import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hourlake.sources.row_blocks import balanced
from hourlake.sources.tables import load_table


def test_rows_of_every_type_come_back_as_they_were(spark):
    kinds = (
        "day date, hour int, `a.b` string, n tinyint, price decimal(38,9), at timestamp, local timestamp_ntz, "
        "tags map<string,array<string>>, pair struct<x:double,y:binary>, yes boolean"
    )
    full = (
        dt.date(2024, 3, 10), 2, "\u00e9", 7, Decimal("-1.000000001"), dt.datetime(2024, 3, 10, 9, 30), dt.datetime(2024, 3, 10, 2, 30, 0, 1),
        {"k": ["v", None], "none": None}, (float("nan"), bytearray(b"\x00")), True,
    )
    rows = [full, full, (None,) * 10, (*full[:2], *(None,) * 8), (dt.date(2024, 3, 11), *full[1:])]
    df = spark.createDataFrame(rows, kinds)
    back = balanced(df, ("day", "hour"))
    assert back.schema == df.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert balanced(df.where("false"), ("day", "hour")).count() == 0


def test_wide_rows_are_shuffled_in_blocks(spark, large):
    events = load_table(spark, large, "adlog")
    out = balanced(events, ("data_date", "data_hour"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only the blocks and their number pass the exchange.
    assert plan.count("Exchange") == 1 and "MapInArrow" in plan.split("Exchange")[1].splitlines()[1]
    keys = ["data_date", "data_hour"]
    count = lambda df: sorted(df.groupBy(*keys).agg(F.count("*"), F.sum(F.hash(*df.columns))).collect())
    assert count(out) == count(events)
