"""Extracts that several runs staged for the same hour: what each lacks, and the hour made whole.

Event rows are compared by a SHA-256 digest of all their columns, so runs meet on
32 bytes a row.  A slice's whole content is each distinct event row as often as the run with
the most copies has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake import spec as S

SLICE = [S.PART_DATE, S.PART_HOUR]


def event_digest(df: DataFrame, layout: S.LayoutSpec = S.AD_REQUEST_LAYOUT) -> Column:
    """Digest of a row's event columns: equal only if all are equal, nulls matching nulls and text exactly."""
    names = {c.lower(): c for c in df.columns}
    # JSON names every value and leaves nulls out, so no two different rows are written alike.
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(names[c.name.lower()]) for c in layout])), 256))


def _copies(staged: DataFrame) -> DataFrame:
    """How often each run has each event row of a slice."""
    return staged.groupBy(*SLICE, S.PART_RUN, event_digest(staged).alias("digest")).agg(F.count("*").alias("copies"))


def rerun_diff(staged: DataFrame) -> DataFrame:
    """Per slice staged by several runs and per run: its rows, and the rows it lacks.

    ``missing_rows`` counts what the slice's whole content has more of than the run.
    """
    runs = staged.groupBy(*SLICE, S.PART_RUN).agg(F.count("*").alias("staged_rows"))
    several = runs.groupBy(*SLICE).agg(F.count("*").alias("runs")).where("runs > 1").select(*SLICE)
    most = _copies(staged.join(several, SLICE, "left_semi")).groupBy(*SLICE, "digest").agg(F.max("copies").alias("copies"))
    whole = most.groupBy(*SLICE).agg(F.sum("copies").alias("whole"))
    return runs.join(whole, SLICE).select(*SLICE, S.PART_RUN, "staged_rows", (F.col("whole") - F.col("staged_rows")).alias("missing_rows"))


_EVENT = ", ".join(S.AD_REQUEST_LAYOUT.sources)
RERUN_DIFF_SQL = f"""
WITH c AS (SELECT date, hour, job_run_id, {_EVENT}, count(*) AS copies FROM adlog_staged GROUP BY ALL),
most AS (SELECT date, hour, {_EVENT}, max(copies) AS copies FROM c GROUP BY ALL),
whole AS (SELECT date, hour, CAST(sum(copies) AS BIGINT) AS n FROM most GROUP BY ALL),
runs AS (SELECT date, hour, job_run_id, count(*) AS staged_rows FROM adlog_staged GROUP BY ALL)
SELECT r.date, r.hour, r.job_run_id, r.staged_rows, w.n - r.staged_rows AS missing_rows
FROM runs r JOIN whole w ON r.date = w.date AND r.hour = w.hour
WHERE (SELECT count(*) FROM runs o WHERE o.date = r.date AND o.hour = r.hour) > 1
"""


def whole_slices(staged: DataFrame) -> DataFrame:
    """The whole content of every staged slice, with all columns.

    Each event row comes from the run with the most copies of it (of equal ones the first run id),
    so rows that only one run staged are kept and those staged again aren't doubled.  Slices
    of a single run pass unchanged.
    """
    several = staged.groupBy(*SLICE).agg(F.min(S.PART_RUN).alias("x"), F.max(S.PART_RUN).alias("y")).where("x != y").select(*SLICE)
    shared = staged.join(several, SLICE, "left_semi").withColumn("digest", event_digest(staged))
    first = F.min(F.struct((-F.col("copies")).alias("less"), S.PART_RUN)).alias("first")
    best = _copies(staged.join(several, SLICE, "left_semi")).groupBy(*SLICE, "digest").agg(first)
    chosen = best.select(*SLICE, "digest", F.col(f"first.{S.PART_RUN}").alias(S.PART_RUN))
    kept = shared.join(chosen, [*SLICE, S.PART_RUN, "digest"], "left_semi").drop("digest")
    return staged.join(several, SLICE, "left_anti").unionByName(kept)


_TYPED = "Time, KEYPART AS KeyPart, TRY_CAST(LINEITEMID AS BIGINT) AS LineItemId, TRY_CAST(IMPRESSIONS AS INTEGER) AS impressions, CAST(REVENUE AS DOUBLE) AS revenue"
WHOLE_SLICES_SQL = f"""
WITH c AS (SELECT date, hour, job_run_id, {_EVENT}, count(*) AS copies FROM adlog_staged GROUP BY ALL),
most AS (SELECT date, hour, {_EVENT}, max(copies) AS copies FROM c GROUP BY ALL)
SELECT date, hour, {_TYPED} FROM (SELECT *, unnest(range(copies)) FROM most)
"""
