"""Properties: partition counts do not change results; filling keeps observed buckets."""

import pytest

from sensorlake.plans import exports, history_reports, server_points
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", [history_reports.summary_report, server_points.device_outage_gaps, exports.dedup_first])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    base = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in job(spark, base).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    # Floating-point sums may differ in the last digit with the order of addition.
    assert_same_rows(results[0], results[1])


def test_filling_never_changes_an_observed_bucket(spark, data_root):
    base = f"{data_root}/odd"
    observed = {(r.device, r.time): r.value for r in server_points.fill_none(spark, base).collect()}
    for job in (server_points.fill_null, server_points.fill_constant, server_points.fill_previous, server_points.fill_linear):
        filled = {(r.device, r.time): r.value for r in job(spark, base).collect()}
        assert all(filled[k] == v for k, v in observed.items())
        assert len(filled) % 168 == 0
