import pytest
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.operators.conform import (
    MissingColumnsError,
    check_extract_columns,
    conform,
    conform_variant,
    layout_for,
    project_extract,
)
from hourlake.sources.tables import load_table

EXPECTED_TYPES = {
    S.PASS: None,
    S.TIME: "string",
    S.BIGINT: "bigint",
    S.INT: "int",
    S.DOUBLE: "double",
    S.JSON_LIST: "array<string>",
    S.JSON_MAP: "map<string,array<string>>",
}


@pytest.mark.parametrize("table,keep", [("adlog", ("data_date", "data_hour")), ("adlog_staged", ("date", "hour", "job_run_id"))])
def test_conformed_schema(spark, sf001, table, keep):
    raw = load_table(spark, sf001, table)
    out = conform(raw, keep=keep)
    fields = out.schema.fields
    assert [f.name for f in fields] == S.AD_REQUEST_LAYOUT.names + list(keep)
    in_types = {f.name.lower(): f.dataType.simpleString() for f in raw.schema.fields}
    for c, f in zip(S.AD_REQUEST_LAYOUT, fields):
        want = EXPECTED_TYPES[c.kind] or in_types[c.name.lower()]
        assert f.dataType.simpleString() == want, c.name
    assert out.schema["EstimatedBackfillRevenue"].dataType.simpleString() == "decimal(18,6)"
    assert out.count() == raw.count()


def test_variants_agree_except_ctmap(spark, odd):
    staged = load_table(spark, odd, "adlog_staged")
    parsed = conform_variant(staged, "parsed")
    raw = conform_variant(staged, "raw_ctmap")
    assert raw.schema["ctmap"].dataType.simpleString() == "string"
    others = [c for c in S.AD_REQUEST_LAYOUT.names if c != "ctmap"]
    to_text = [F.to_json(F.struct(*others)).alias("j")]
    assert parsed.select(*to_text).exceptAll(raw.select(*to_text)).count() == 0
    assert raw.select("ctmap").exceptAll(staged.select(F.col("CTMAP").alias("ctmap"))).count() == 0


def test_unknown_variant_raises():
    with pytest.raises(ValueError):
        layout_for("str2")


def test_missing_columns_are_named(spark, sf001):
    raw = load_table(spark, sf001, "adlog_staged").drop("CTMAP", "HB_CRID")
    with pytest.raises(MissingColumnsError) as err:
        conform(raw)
    assert err.value.missing == ["ctmap", "hb_crid"]
    report = {r["column"]: r for r in check_extract_columns(spark, raw).collect()}
    assert len(report) == 101 and not report["ctmap"]["found"] and report["ctmap"]["input_type"] is None
    assert report["TimeUsec2"]["input_type"] == "decimal(38,0)" and report["Time"]["input_type"] == "string"


def test_extract_renders_time_and_keeps_source_names(spark, sf001):
    ev = load_table(spark, sf001, "adlog")
    ex = project_extract(ev, keep=("data_date", "data_hour"))
    assert ex.columns[:3] == ["TIME", "TIMEUSEC2", "KEYPART"]
    assert ex.schema["TIME"].dataType.simpleString() == "string"
    bad = ex.where(F.col("TIME").isNotNull() & ~F.col("TIME").rlike(r"^\d{4}-\d\d-\d\d-\d\d:\d\d:\d\d$"))
    assert bad.count() == 0


def test_conform_plan_is_narrow(spark, sf001):
    ev = load_table(spark, sf001, "adlog")
    plan = conform(ev)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hour_selection_is_pushed_to_the_scan(spark, sf001):
    import datetime as dt

    from hourlake.operators.hours import select_hours

    ev = load_table(spark, sf001, "adlog")
    picked = select_hours(ev, [(dt.date(2024, 4, 12), 20), (dt.date(2024, 4, 12), 20), (dt.date(2024, 4, 13), 1)])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(data_date" in plan
    assert "Exchange" not in plan and "Join" not in plan
