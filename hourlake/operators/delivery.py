"""Delivery reports over the warehouse log: hours, sessions, line items, targeting and pages.

All are groupings that Spark combines before the shuffle, so one very busy session, ad
unit, line item or page is spread over tasks.  Distinct values are counted by grouping on them
first.  Counters are converted as the export converts them; nulls add nothing to a sum, and a sum
without any value is 0.

Each ``..._SQL`` states what a report returns, for DuckDB over a view named ``adlog``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake import spec as S
from hourlake.functions import parse_json_list, parse_json_multimap, to_bigint, to_int

MONEY = "decimal(28,6)"


def _counter(events: DataFrame, name: str) -> Column:
    return to_int(F.col(name), events.schema[name].dataType)


def _total(column: Column | str, kind: str = "bigint") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


_SUM = "CAST(coalesce(sum({}), 0) AS {})"


def _total_sql(column: str) -> str:
    return _SUM.format(f"TRY_CAST({column} AS INTEGER)", "BIGINT")


_REVENUE_SQL = _SUM.format("REVENUE", "DECIMAL(28,6)")


def hourly_delivery(events: DataFrame) -> DataFrame:
    """Requests, fill, viewability, clicks and revenue per slice and ad unit; no ad unit is a group of its own."""
    sums = {"impressions": "IMPRESSIONS", "measurable": "MEASURABLE", "viewable": "VIEWABLE", "clicks": "CLICK"}
    unit = to_bigint(F.col("ADUNITID"), events.schema["ADUNITID"].dataType)
    return events.groupBy(S.LOG_DATE, S.LOG_HOUR, unit.alias("ad_unit_id")).agg(
        F.count("*").alias("requests"),
        F.count_if("ISFILLEDREQUEST").alias("filled"),
        *[_total(_counter(events, source)).alias(name) for name, source in sums.items()],
        _total("REVENUE", MONEY).alias("revenue"),
    )


HOURLY_DELIVERY_SQL = f"""
SELECT data_date, data_hour, TRY_CAST(ADUNITID AS BIGINT) AS ad_unit_id, count(*) AS requests,
  count(*) FILTER (WHERE ISFILLEDREQUEST) AS filled, {_total_sql("IMPRESSIONS")} AS impressions,
  {_total_sql("MEASURABLE")} AS measurable, {_total_sql("VIEWABLE")} AS viewable, {_total_sql("CLICK")} AS clicks,
  {_REVENUE_SQL} AS revenue
FROM adlog GROUP BY ALL
"""


def reader_sessions(events: DataFrame) -> DataFrame:
    """One row per session: requests, pages, impressions, revenue, first and last time, entry page.

    The entry page is that of the earliest row; of several at that time, the first in code-point order.
    Rows are grouped by session and page before the session, so pages are counted exactly
    and the rows of a busy session are spread over tasks.
    """
    at, url = F.col("TIME"), F.col("REFERERURL")
    entry = F.min(F.when(at.isNotNull(), F.struct(at.alias("at"), url.isNull().alias("none"), url.alias("url")))).alias("entry")
    by_page = events.where("SESS IS NOT NULL").groupBy(F.col("SESS").alias("sess"), "PVK").agg(
        F.count("*").alias("requests"), F.sum(_counter(events, "IMPRESSIONS")).alias("impressions"),
        F.sum("REVENUE").alias("revenue"), F.max(at).alias("last_time"), entry,
    )
    sessions = by_page.groupBy("sess").agg(
        F.sum("requests").alias("requests"), F.count("PVK").alias("pages"), _total("impressions").alias("impressions"),
        _total("revenue", MONEY).alias("revenue"), F.max("last_time").alias("last_time"), F.min("entry").alias("entry"),
    )
    return sessions.select(
        "sess", "requests", "pages", "impressions", "revenue", F.col("entry.at").alias("first_time"), "last_time",
        F.col("entry.url").alias("entry_url"),
    )


READER_SESSIONS_SQL = f"""
WITH s AS (SELECT SESS AS sess, count(*) AS requests, count(DISTINCT PVK) AS pages, {_total_sql("IMPRESSIONS")} AS impressions,
             {_REVENUE_SQL} AS revenue, min(TIME) AS first_time, max(TIME) AS last_time
           FROM adlog WHERE SESS IS NOT NULL GROUP BY SESS)
SELECT *, (SELECT min(REFERERURL) FROM adlog a WHERE a.SESS = s.sess AND a.TIME = s.first_time) AS entry_url FROM s
"""


def line_item_frequency(events: DataFrame) -> DataFrame:
    """How many users saw a line item how often; users who saw none of its impressions are left out."""
    item = to_bigint(F.col("LINEITEMID"), events.schema["LINEITEMID"].dataType).alias("line_item_id")
    seen = events.select(item, "USERID", _counter(events, "IMPRESSIONS").alias("n")).where("line_item_id IS NOT NULL AND USERID IS NOT NULL")
    users = seen.groupBy("line_item_id", "USERID").agg(F.sum("n").alias("frequency")).where("frequency > 0")
    return users.groupBy("line_item_id", "frequency").agg(F.count("*").alias("users"))


LINE_ITEM_FREQUENCY_SQL = f"""
WITH u AS (SELECT TRY_CAST(LINEITEMID AS BIGINT) AS line_item_id, USERID, {_total_sql("IMPRESSIONS")} AS frequency
           FROM adlog WHERE USERID IS NOT NULL GROUP BY ALL)
SELECT line_item_id, frequency, count(*) AS users FROM u WHERE line_item_id IS NOT NULL AND frequency > 0 GROUP BY ALL
"""


def targeting_values(events: DataFrame) -> DataFrame:
    """Requests, impressions, viewable impressions and revenue per targeting key and value.

    A row counts once for each of its keys and values, however often they repeat in its map.
    """
    pairs = F.flatten(
        F.transform(
            F.map_entries(parse_json_multimap(F.col("CTMAP"))),
            lambda entry: F.transform(
                F.coalesce(entry["value"], F.array().cast("array<string>")),
                lambda value: F.struct(entry["key"].alias("key"), value.alias("value")),
            ),
        )
    )
    rows = events.select(
        F.explode(F.array_distinct(pairs)).alias("pair"), _counter(events, "IMPRESSIONS").alias("impressions"),
        _counter(events, "VIEWABLE").alias("viewable"), "REVENUE",
    )
    return rows.where("pair.value IS NOT NULL").groupBy("pair.key", "pair.value").agg(
        F.count("*").alias("requests"), _total("impressions").alias("impressions"), _total("viewable").alias("viewable"),
        _total("REVENUE", MONEY).alias("revenue"),
    )


def page_revenue(events: DataFrame) -> DataFrame:
    """What each page earns and how often it is viewed, whatever scheme, query, fragment or host case its address has."""
    bare = F.regexp_replace(F.regexp_extract("REFERERURL", r"^[^?#]*", 0), r"^.*?://", "")
    host = F.regexp_extract(bare, r"^[^/]*", 0)
    page = F.concat(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substring(bare, F.length(host) + 1, F.length(bare)))
    rows = events.select(page.alias("page"), "PVK", _counter(events, "IMPRESSIONS").alias("impressions"), "REVENUE").where("page != ''")
    views = rows.groupBy("page", "PVK").agg(
        F.count("*").alias("requests"), F.sum("impressions").alias("impressions"), F.sum("REVENUE").alias("revenue")
    )
    return views.groupBy("page").agg(
        F.sum("requests").alias("requests"), F.count("PVK").alias("views"), _total("impressions").alias("impressions"),
        _total("revenue", MONEY).alias("revenue"),
    )


_BARE_SQL = "split_part(split_part(REFERERURL, '?', 1), '#', 1)"
PAGE_REVENUE_SQL = f"""
WITH a AS (SELECT *, CASE WHEN contains({_BARE_SQL}, '://')
                     THEN substr({_BARE_SQL}, strpos({_BARE_SQL}, '://') + 3) ELSE {_BARE_SQL} END AS bare FROM adlog),
p AS (SELECT *, translate(split_part(bare, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                || substr(bare, length(split_part(bare, '/', 1)) + 1) AS page FROM a)
SELECT page, count(*) AS requests, count(DISTINCT PVK) AS views, {_total_sql("IMPRESSIONS")} AS impressions, {_REVENUE_SQL} AS revenue
FROM p WHERE page <> '' GROUP BY page
"""


def segment_overlap(events: DataFrame) -> DataFrame:
    """Readers of every two audience segments that share any, how many they share, and that as a part of all readers of either.

    Readers with the same segments are counted together first.  A reader's list is no longer than the
    number of segments there are, and its pairs are formed one by one, never held together.
    """
    seen = events.where("USERID IS NOT NULL").select(
        "USERID", F.explode(F.array_distinct(parse_json_list(F.col("AUDIENCESEGMENTIDS")))).alias("segment")
    )
    readers = seen.groupBy("USERID").agg(F.sort_array(F.collect_set("segment")).alias("segments"))
    alike = readers.groupBy("segments").agg(F.count("*").alias("readers"))
    # A segment paired with itself counts all its readers.
    pairs = alike.select("segments", "readers", F.posexplode("segments").alias("at", "segment_a")).select(
        "segment_a", F.explode(F.slice("segments", F.col("at") + 1, F.size("segments"))).alias("segment_b"), "readers"
    )
    shared = pairs.groupBy("segment_a", "segment_b").agg(F.sum("readers").alias("shared"))
    own = shared.where("segment_a = segment_b")
    a = own.select("segment_a", F.col("shared").alias("readers_a"))
    b = own.select("segment_b", F.col("shared").alias("readers_b"))
    return shared.where("segment_a != segment_b").join(a, "segment_a").join(b, "segment_b").select(
        "segment_a", "segment_b", "readers_a", "readers_b", "shared",
        (F.col("shared") / (F.col("readers_a") + F.col("readers_b") - F.col("shared"))).alias("overlap"),
    )


def ab_test(events: DataFrame) -> DataFrame:
    """Sessions, average revenue and its standard error per experiment group; sessions that saw several groups are one more row.

    Revenue is added up exactly per session first; only sessions with exactly one group belong to it.
    """
    rows = events.where("SESS IS NOT NULL").select("SESS", "REVENUE", parse_json_list(F.col("ABGROUP")).alias("groups"))
    money = rows.groupBy("SESS").agg(_total("REVENUE", MONEY).alias("revenue"))
    seen = rows.select("SESS", F.explode("groups").alias("ab_group")).where("ab_group IS NOT NULL")
    own = seen.groupBy("SESS").agg(F.min("ab_group").alias("first"), F.max("ab_group").alias("last"))
    sessions = money.join(own, "SESS").select(F.when(F.col("first") == F.col("last"), F.col("first")).alias("ab_group"), F.col("revenue").cast("double").alias("revenue"))
    return sessions.groupBy("ab_group").agg(
        F.count("*").alias("sessions"), F.avg("revenue").alias("mean_revenue"),
        F.when(F.count("*") > 1, F.stddev_samp("revenue") / F.sqrt(F.count("*"))).alias("standard_error"),
    )
