import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from hourlake.functions import (
    epoch_micros,
    format_event_time,
    parse_json_list,
    parse_json_multimap,
    slice_start,
    to_bigint,
    to_double,
    to_int,
)


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype)]))


def test_int_casts_from_text(spark):
    df = _one_col(spark, [" 12 ", "abc", "1e3", "1.9", "-1.9", None, "99999999999"], StringType())
    got = [r[0] for r in df.select(to_int(F.col("v"), StringType())).collect()]
    assert got == [12, None, None, 1, -1, None, None]


def test_casts_from_decimal_truncate_and_never_wrap(spark):
    values = [Decimal("1.9"), Decimal("-1.9"), Decimal("3000000000"), Decimal("2147483647"), None]
    df = _one_col(spark, values, DecimalType(38, 1))
    ints = [r[0] for r in df.select(to_int(F.col("v"))).collect()]
    assert ints == [1, -1, None, 2147483647, None]
    big = _one_col(spark, [Decimal("99999999999999999999"), Decimal("-9223372036854775808")], DecimalType(38, 0))
    assert [r[0] for r in big.select(to_bigint(F.col("v"))).collect()] == [None, -9223372036854775808]


def test_double_keeps_sign(spark):
    df = _one_col(spark, [Decimal("-1.250000"), Decimal("0.100000"), None], DecimalType(18, 6))
    assert [r[0] for r in df.select(to_double(F.col("v"))).collect()] == [-1.25, 0.1, None]


def test_json_list_rules(spark):
    # Made-up JSON texts covering each parsing rule.
    cases = {
        '["a","b"]': ["a", "b"],
        '[\n  "a",\n  "b"\n]': ["a", "b"],
        "[]": [],
        "[1,2.50,true,null]": ["1", "2.5", "true", None],
        '[{"x": 1},["y"]]': ['{"x":1}', '["y"]'],
        "['a']": ["a"],
        '["a"] junk': ["a"],
        '[" pad ", "é"]': [" pad ", "é"],
        '"a"': None,
        '{"a":1}': None,
        '["a"': None,
        "null": None,
        "": None,
    }
    df = _one_col(spark, list(cases), StringType())
    got = {r[0]: r[1] for r in df.select("v", parse_json_list(F.col("v"))).collect()}
    assert got == cases


def test_json_multimap_rules(spark):
    # Made-up targeting maps covering each parsing rule.
    cases = {
        '{"a":["x","y"],"b":[]}': [("a", ["x", "y"]), ("b", [])],
        "{}": [],
        '{"a":null}': [("a", None)],
        '{"a":[1]}': [("a", ["1"])],
        '{"a":["x"],"a":["y"]}': [("a", ["x"]), ("a", ["y"])],
        '{"pos":["1"],"Pos":["2"]}': [("pos", ["1"]), ("Pos", ["2"])],
        '{"a":["x"],"b":"y"}': None,
        '{"a":{"b":1}}': None,
        "[]": None,
        '{"a":': None,
        "": None,
        '{"a":["x"]} junk': [("a", ["x"])],
    }
    df = _one_col(spark, list(cases), StringType())
    rows = df.select("v", F.map_entries(parse_json_multimap(F.col("v"))).alias("e")).collect()
    got = {r["v"]: (None if r["e"] is None else [(e[0], e[1]) for e in r["e"]]) for r in rows}
    assert got == cases


def test_event_time_is_zone_free(spark):
    # 02:30 on 2024-03-10 does not exist in the session zone (a DST gap).
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30, 0, 999000),), (dt.datetime(2024, 4, 8, 0, 0, 1),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(format_event_time(F.col("t"))).collect()]
    assert got == ["2024-03-10-02:30:00", "2024-04-08-00:00:01", None]
    micros = df.select(epoch_micros(F.col("t"))).first()[0]
    assert micros == int(dt.datetime(2024, 3, 10, 2, 30, 0, 999000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_slice_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 12), 20), (dt.date(2024, 3, 10), 2)], "d date, h int")
    got = [r[0] for r in df.select(slice_start(F.col("d"), F.col("h"))).collect()]
    assert got == [dt.datetime(2024, 4, 12, 20), dt.datetime(2024, 3, 10, 2)]


def _brute_list(text):
    """Independent parser for the list rules, for texts Python's json reads."""
    if text is None:
        return None
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return "skip"
    if not isinstance(value, list):
        return None

    def render(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return str(v)

    return [render(v) for v in value]


def test_json_lists_match_brute_force_on_dirty_data(spark, odd):
    from hourlake.sources.tables import load_table

    ev = load_table(spark, odd, "adlog")
    cols = ["REQUESTEDADUNITSIZES", "AUDIENCESEGMENTIDS", "HB_PB", "VERTICALS"]
    rows = ev.select(*[F.col(c).alias(f"t{i}") for i, c in enumerate(cols)],
                     *[parse_json_list(F.col(c)).alias(f"p{i}") for i, c in enumerate(cols)]).collect()
    checked = 0
    for r in rows:
        for i in range(len(cols)):
            want = _brute_list(r[f"t{i}"])
            if want == "skip":
                continue
            if want is not None and any(isinstance(x, str) and ("e" in x.lower() and x[0].isdigit()) for x in want):
                continue  # exponent notation is rendered differently by the two readers
            assert r[f"p{i}"] == want, (r[f"t{i}"], r[f"p{i}"], want)
            checked += 1
    assert checked > 1000
