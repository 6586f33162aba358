"""Saved replies against Python's json module; display text against exact decimal rounding."""

import json
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from sensorlake.plans import history_reports, replies
from sensorlake.schema import SERVER_FIELDS
from tests.compare import assert_same_rows
from tests.test_exports_brute_force import iso_instant


def _bodies(base):
    return duckdb.connect().execute(f"SELECT path, body FROM '{base}/query_responses.parquet'").fetchall()


def _usable(body):
    try:
        reply = json.loads(body)
    except ValueError:
        return None
    if not isinstance(reply, dict) or reply.get("error") is not None:
        return None
    first = (reply.get("results") or [None])[0]
    if not isinstance(first, dict) or first.get("error") is not None:
        return None
    return first.get("series") or []


def _as_float(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_convert_saved_responses(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    want = []
    for path, body in _bodies(base):
        for s in _usable(body) or []:
            cols = s["columns"]
            for values in s.get("values") or []:
                row = dict(zip(cols, values))
                want.append((path, (s.get("tags") or {}).get("devID"), iso_instant(row.get("time")),
                             *[_as_float(row.get(server)) for _, server in SERVER_FIELDS]))
    got = [tuple(r) for r in replies.convert_saved_responses(spark, base).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_query_responses(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    want = []
    for path, body in _bodies(base):
        try:
            reply = json.loads(body)
        except ValueError:
            want.append((path, "error", "unreadable", 0, 0))
            continue
        first = (reply.get("results") or [{}])[0] or {}
        series = first.get("series") or []
        n_points = sum(len(s.get("values") or []) for s in series)
        error = reply.get("error") or first.get("error")
        status = "error" if error else ("empty" if n_points == 0 else "ok")
        want.append((path, status, error, len(series), n_points))
    got = [tuple(r) for r in replies.check_query_responses(spark, base).collect()]
    assert_same_rows(got, want)


STATUS = {
    None: None,
    "Good": "Good (0–12 µg/m³)",
    "Moderate": "Moderate (12.1–35.4 µg/m³)",
    "Unhealthy for Sensitive Groups": "Unhealthy for Sensitive Groups (35.5–55.4 µg/m³)",
    "Unhealthy": "Unhealthy (55.5–150.4 µg/m³)",
    "Very Unhealthy": "Very Unhealthy (150.5–250.4 µg/m³)",
    "Hazardous": "Hazardous (250.5+ µg/m³)",
}


def _text(x, unit=""):
    if x is None:
        return None
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + unit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_summary_text(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    summary = {r.device: r for r in history_reports.summary_report(spark, base).collect()}
    got = {r.device: r for r in history_reports.format_summary_text(spark, base).collect()}
    assert got.keys() == summary.keys()
    for device, s in summary.items():
        t = got[device]
        assert t.avg_pm25 == _text(s.avg_pm25, " µg/m³")
        assert t.max_pm25 == _text(s.max_pm25, " µg/m³")
        assert t.min_pm25 == _text(s.min_pm25, " µg/m³")
        assert t.status == STATUS[s.category]
        assert t.avg_temp_f == _text(s.avg_temp_f, " °F")
        assert t.avg_rh == _text(s.avg_rh, " %")
        assert t.avg_aqi == _text(s.avg_aqi)
        assert t.avg_heat_index == _text(s.avg_heat_index, " °F")
        assert t.peak_hour_text == (None if s.peak_hour is None else f"{s.peak_hour}:00")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_series_json(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    want = []
    for path, body in _bodies(base):
        for s in _usable(body) or []:
            cols = s["columns"]
            for values in s.get("values") or []:
                row = dict(zip(cols, values))
                device = (s.get("tags") or {}).get("devID")
                for column, value in zip(cols, values):
                    if column != "time":
                        want.append((path, device, iso_instant(row.get("time")), column, _as_float(value)))
    got = [tuple(r) for r in replies.scan_series_json(spark, base).collect()]
    assert_same_rows(got, want)


def test_very_large_replies_and_repeated_names_give_all_points(spark):
    from pyspark.sql import functions as F

    from sensorlake.sources import responses

    # Made-up replies: one of over 128 MiB, built by Spark from long notes, and one that repeats a name.
    point = F.concat(F.lit('["2024-06-01T00:00:00Z",7.5,"'), F.repeat(F.lit("x"), F.col("id") + 1_500_000), F.lit('"]'))
    head = '{"results":[{"series":[{"tags":{"devID":"n1"},"columns":["time","pm.2.5","note"],"values":['
    large = F.concat(F.lit(head), F.array_join(F.array_repeat(point, 95), ","), F.lit("]}]}]}"))
    repeated = head.replace('"tags"', '"name":"a","name":"b","tags"') + '["2024-06-01T00:00:00Z",1.5,""]]}]}]}'
    rows = spark.range(1).select(F.lit("large").alias("path"), large.alias("body")).union(spark.createDataFrame([("repeated", repeated)]))
    points = responses.flatten_replies(rows).groupBy("path").agg(F.count("pm_2_5"), F.sum("pm_2_5"))
    assert sorted(map(tuple, points.collect())) == [("large", 95, 712.5), ("repeated", 1, 1.5)]
    assert responses.reply_errors(rows).count() == 0
    odd = spark.createDataFrame([(b,) for b in ["{} {}", "", "  ", "nope", "{", "{},{}", "{}]", "[1", None]], "body string")
    assert odd.count() == responses.reply_errors(odd.selectExpr("body as path", "body")).where("error = 'unreadable'").count()
