"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from sensorlake.plans import exports, history_reports, reference_sql, reference_sql_names, server_points
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (history_reports, server_points, exports):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    df = JOBS[name](spark, base)
    names, expected = duckdb_rows(base, reference_sql(name))
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)
