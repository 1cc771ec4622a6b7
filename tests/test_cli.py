"""The command line lists every job and writes a job's result to a new folder."""

from slicewise.__main__ import main


def test_cli_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "speed")
    assert main(["delivery_speed", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["order_id", "runner_id", "km_per_min"]
