"""The command line runs a job with keyword arguments."""

from tidemark import cli


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    code = cli.main(["read_rollup", f"{data_root}/sf0.001", "start=2026-06-08 00:00", "--out", out])
    assert code == 0
    written = spark.read.parquet(out)
    assert written.columns == ["bucket", "event_type", "count"] and written.count() > 0


def test_cli_rejects_unknown_jobs():
    import pytest

    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
    with pytest.raises(SystemExit):
        cli.find_job("instant")
