"""Physical plans: no Python evaluation, time bounds pushed to the scan, columns pruned."""

import inspect
import re

import pytest

from sensorlake.plans import exports, history_reports, replies, server_points

MODULES = (history_reports, server_points, exports, replies)
READ_ONLY_JOBS = sorted(
    (name, fn)
    for module in MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    and "output_dir" not in inspect.signature(fn).parameters
)


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("name, job", READ_ONLY_JOBS, ids=[n for n, _ in READ_ONLY_JOBS])
def test_no_python_evaluation(spark, data_root, name, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize(
    "job, bounds",
    [
        (history_reports.summary_report, ["GreaterThanOrEqual(time,2024-06-01 04:00:00.0)", "LessThanOrEqual(time,2024-08-31 04:00:00.0)"]),
        (server_points.readings_in_utc_range, ["GreaterThanOrEqual(time,2024-10-07 00:00:00.0)", "LessThan(time,2024-10-21 23:59:59.0)"]),
        (server_points.readings_in_lookback, ["GreaterThan(time,2024-10-26 00:00:00.0)", "LessThanOrEqual(time,2024-12-01 00:00:00.0)"]),
        (server_points.fill_linear, ["GreaterThanOrEqual(time,2024-10-07 00:00:00.0)", "LessThan(time,2024-10-14 00:00:00.0)"]),
    ],
)
def test_time_bounds_reach_the_scan(spark, data_root, job, bounds):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plan))
    assert all(b in pushed for b in bounds), pushed


def test_flagship_reads_only_needed_columns(spark, data_root):
    plan = _plan(history_reports.summary_report(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["aqi", "device", "pm_2_5", "rh", "temp_f", "time"]
