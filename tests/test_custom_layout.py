"""A small made-up hourly table with its own layout goes through the same steps."""

import datetime as dt
from decimal import Decimal

from hourlake.operators import joblog as L
from hourlake.operators.conform import conform, project_extract
from hourlake.plans.export import export_pending
from hourlake.spec import LayoutSpec

LAYOUT = LayoutSpec.parse(
    """
    EventTime time
    UserId bigint
    Tags json_list
    Attrs json_map
    Price double
    Note pass
    """
)


def _events(spark):
    # Made-up events for the test.
    rows = [
        (dt.datetime(2024, 5, 1, 3, 15, 0, 500000), Decimal("42"), '["a","b"]', '{"k":["v"]}', Decimal("1.500000"), "x", dt.date(2024, 5, 1), 3),
        (dt.datetime(2024, 5, 1, 3, 59, 59), Decimal("99999999999999999999"), "oops", '{"k":"v"}', None, None, dt.date(2024, 5, 1), 3),
        (None, None, None, None, Decimal("-2.000000"), "y", dt.date(2024, 5, 1), 4),
    ]
    schema = ("EVENTTIME timestamp_ntz, USERID decimal(38,0), TAGS string, ATTRS string, PRICE decimal(18,6), "
              "NOTE string, data_date date, data_hour int")
    return spark.createDataFrame(rows, schema)


def test_custom_layout_conform_and_extract(spark):
    ev = _events(spark)
    out = conform(ev, LAYOUT).collect()
    assert [tuple(r) for r in out] == [
        ("2024-05-01-03:15:00", 42, ["a", "b"], {"k": ["v"]}, 1.5, "x"),
        ("2024-05-01-03:59:59", None, None, None, None, None),
        (None, None, None, None, -2.0, "y"),
    ]
    assert project_extract(ev, LAYOUT).columns == ["EVENTTIME", "USERID", "TAGS", "ATTRS", "PRICE", "NOTE"]


def test_custom_layout_export(spark, scratch):
    ev = _events(spark)
    log = spark.createDataFrame([(dt.date(2024, 5, 1), 3, 11, None, None, None, None),
                                 (dt.date(2024, 5, 1), 4, 11, None, None, None, None)], L.LOG_SCHEMA)
    out = export_pending(spark, ev, log, output_root=f"{scratch}/t", log_root=f"{scratch}/l", run_id="jr_custom",
                         now=dt.datetime(2024, 5, 2), layout=LAYOUT)
    assert out.exported == [(dt.date(2024, 5, 1), 3), (dt.date(2024, 5, 1), 4)]
    table = spark.read.parquet(f"{scratch}/t")
    assert table.columns == ["EventTime", "UserId", "Tags", "Attrs", "Price", "Note", "date", "hour"]
    assert table.count() == 3
