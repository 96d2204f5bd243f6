import json

from hourlake.__main__ import build_parser, main


def test_parser_rejects_unknown_variant():
    parser = build_parser()
    try:
        parser.parse_args(["replay", "--src", "a", "--dst", "b", "--variant", "str"])
    except SystemExit as exc:
        assert exc.code != 0
    else:
        raise AssertionError("unknown variant accepted")


def test_export_command(spark, sf001, scratch, capsys):
    code = main([
        "export", "--events", f"{sf001}/adlog.parquet", "--log", f"{sf001}/export_job_log.parquet",
        "--output", f"{scratch}/t", "--log-root", f"{scratch}/l", "--run-id", "jr_cli",
        "--capture-root", f"{scratch}/c", "--capture-date", "2024-04-14", "--capture-hours", "16-22",
        "--now", "2024-04-16T09:00:00",
    ])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["exported"] and not report["failed"]
    assert spark.read.parquet(report["log_path"]).count() == spark.read.parquet(f"{sf001}/export_job_log.parquet").count()
    assert spark.read.parquet(f"{scratch}/c").count() > 0
    done = spark.read.parquet(report["log_path"]).where("processor_job_id = 'jr_cli'").collect()
    assert done and {str(r["process_started_at"]) for r in done} == {"2024-04-16 09:00:00"}
    assert main(["replay", "--src", f"{scratch}/c", "--dst", f"{scratch}/r", "--variant", "raw_ctmap"]) == 0
    assert spark.read.parquet(f"{scratch}/r").count() == spark.read.parquet(f"{scratch}/c").count()


def test_capture_command(spark, sf001, scratch):
    staged = f"{sf001}/adlog_staged.parquet"
    assert main(["capture", "--staged", staged, "--dst", f"{scratch}/c", "--date", "2024-04-12", "--hours", "19-22"]) == 0
    got = spark.read.parquet(f"{scratch}/c")
    want = spark.read.parquet(staged).where("date = '2024-04-12' AND hour BETWEEN 19 AND 22")
    assert got.count() == want.count() > 0
