"""Command line: ``spark-submit -m hourlake <command> ...`` or ``python -m hourlake``.

Commands:

- ``export``: one export run (claim, conform, replace hours, new log version);
- ``replay``: conform captured raw slices with a chosen variant;
- ``capture``: copy raw staged slices of one date and hour range aside.

Tables are Parquet paths; ``--events-jdbc``/``--log-jdbc`` instead read them
as queries run by a warehouse over JDBC (``--jdbc-option key=value`` repeats).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators.conform import VARIANTS
from hourlake.plans.export import CaptureWindow, export_pending
from hourlake.plans.replay import replay
from hourlake.sources.lake import STAGED_FILE_BYTES, capture_raw
from hourlake.sources.warehouse import scan_query


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _table(spark: SparkSession, path: str | None, jdbc_query: str | None, args) -> DataFrame:
    if jdbc_query:
        return scan_query(spark, args.jdbc_url, jdbc_query, _options(args.jdbc_option))
    return spark.read.parquet(path)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hourlake")
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("export", help="export every waiting hour")
    e.add_argument("--events", help="Parquet path of the event log")
    e.add_argument("--events-jdbc", help="warehouse query returning the event log")
    e.add_argument("--log", help="Parquet path of the current job-log version")
    e.add_argument("--log-jdbc", help="warehouse query returning the job log")
    e.add_argument("--jdbc-url")
    e.add_argument("--jdbc-option", action="append", default=[])
    e.add_argument("--output", required=True, help="hour-partitioned output table")
    e.add_argument("--log-root", required=True, help="folder receiving the new log version")
    e.add_argument("--run-id", required=True)
    e.add_argument("--min-rows", type=int, default=10)
    e.add_argument("--variant", choices=VARIANTS, default=VARIANTS[0])
    e.add_argument("--stage-root", help="also unload raw extracts here, under the run id")
    e.add_argument("--stage-file-bytes", type=int, default=STAGED_FILE_BYTES, help="staged file size cap")
    e.add_argument("--capture-root", help="copy raw hours of --capture-date aside")
    e.add_argument("--capture-date", type=_date)
    e.add_argument("--capture-hours", default="0-23", help="inclusive range, such as 20-23")
    e.add_argument("--resume", action="store_true", help="restart a stopped run under its own id")
    e.add_argument("--now", type=dt.datetime.fromisoformat, help="the run's clock (default: now)")

    r = sub.add_parser("replay", help="conform captured raw slices")
    r.add_argument("--src", required=True)
    r.add_argument("--dst", required=True)
    r.add_argument("--variant", choices=VARIANTS, default=VARIANTS[0])

    c = sub.add_parser("capture", help="copy raw staged slices aside")
    c.add_argument("--staged", required=True)
    c.add_argument("--dst", required=True)
    c.add_argument("--date", type=_date, required=True)
    c.add_argument("--hours", default="0-23")
    return p


def _hours(text: str) -> tuple[int, int]:
    lo, _, hi = text.partition("-")
    return int(lo), int(hi or lo)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hourlake-{args.command}").getOrCreate()
    if args.command == "export":
        capture = None
        if args.capture_root:
            lo, hi = _hours(args.capture_hours)
            capture = CaptureWindow(args.capture_root, args.capture_date, lo, hi)
        out = export_pending(
            spark,
            _table(spark, args.events, args.events_jdbc, args),
            _table(spark, args.log, args.log_jdbc, args),
            output_root=args.output,
            log_root=args.log_root,
            run_id=args.run_id,
            min_rows=args.min_rows,
            variant=args.variant,
            stage_root=args.stage_root,
            stage_file_bytes=args.stage_file_bytes,
            capture=capture,
            resume=args.resume,
            now=args.now,
        )
        report = {
            "run_id": out.run_id,
            "log_path": out.log_path,
            "exported": [f"{d}/{h}" for d, h in out.exported],
            "released": [f"{d}/{h}" for d, h in out.released],
            "failed": {f"{d}/{h}": msg for (d, h), msg in out.errors.items()},
        }
        print(json.dumps(report))
        return 1 if out.failed else 0
    if args.command == "replay":
        replay(spark, args.src, args.dst, args.variant)
        return 0
    lo, hi = _hours(args.hours)
    capture_raw(spark.read.parquet(args.staged), args.dst, args.date, lo, hi)
    return 0


if __name__ == "__main__":
    sys.exit(main())
