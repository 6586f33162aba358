"""The command-line entry point lists jobs, passes typed parameters and writes results."""

import os
import tempfile

from sensorlake.__main__ import _value, jobs, main


def test_jobs_and_values():
    names = jobs()
    assert {"summary_report", "consolidate_device_histories", "fill_linear"} <= set(names)
    assert (_value("false"), _value("7"), _value("2024-06-01"), _value('["rh"]')) == (False, 7, "2024-06-01", ["rh"])


def test_runs_a_job_and_writes_parquet(spark, data_root, capsys):
    assert main(["--list"]) == 0
    assert "peak_hour:" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    assert main(["summary_report", f"{data_root}/sf0.01", "--param", "include_end_day=true", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and written.columns[0] == "device"
