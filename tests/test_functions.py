"""Column functions on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import (
    heat_index,
    localize_wall_clock,
    parse_instant,
    parse_wall_clock,
    pm25_category,
    pm25_color,
    pm25_label,
    to_number,
    two_decimals,
)

UTC = dt.timezone.utc


def _one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "t, r, expected, dry",
    [
        (70, 50, 69.05, False),
        (79.9, 90, 81.82, False),
        (90, 39.9, 90.5753, False),
        (100, 10, 100.17, False),
        (80, 40, 79.929373, False),
        (90, 60, 99.677718, False),
        (85, 85, 99.114032, False),
        (85, 90, 101.780804, False),
        (87, 90, 109.183185, False),
        (88, 90, 113.247265, False),
        (100, 10, 94.122483, True),
        (70, 50, 69.05, True),
    ],
)
def test_heat_index_branches(spark, t, r, expected, dry):
    [value] = _one(spark, "t double, r double", [(float(t), float(r))], heat_index(F.col("t"), F.col("r"), dry))
    assert value == pytest.approx(expected, abs=5e-6)


def test_heat_index_missing_input(spark):
    values = _one(spark, "t double, r double", [(None, 50.0), (80.0, None)], heat_index(F.col("t"), F.col("r")))
    assert values == [None, None]


def test_pm25_band_boundaries(spark):
    rows = [(x,) for x in [12.0, 12.05, 35.4, 35.45, 55.4, 55.45, 150.4, 150.45, 250.4, 250.45, -1.0, None]]
    df = spark.createDataFrame(rows, "x double")
    got = [tuple(r) for r in df.select(pm25_category(F.col("x")), pm25_color(F.col("x"))).collect()]
    assert got == [
        ("Good", "green"), ("Moderate", "yellow"), ("Moderate", "yellow"),
        ("Unhealthy for Sensitive Groups", "orange"), ("Unhealthy for Sensitive Groups", "orange"),
        ("Unhealthy", "red"), ("Unhealthy", "red"), ("Very Unhealthy", "purple"), ("Very Unhealthy", "purple"),
        ("Hazardous", "maroon"), ("Good", "green"), (None, None),
    ]
    [label] = [r[0] for r in df.limit(1).select(pm25_label(F.col("x"))).collect()]
    assert label == "Good (0–12 µg/m³)"


def test_two_decimals_rounds_exact_binary_value(spark):
    rows = [(x,) for x in [2.675, 0.125, 1.005, 1234567.891, -0.375, 30.0, None]]
    got = _one(spark, "x double", rows, two_decimals(F.col("x"), " °F"))
    # 2.675 and 1.005 are stored just below the half; 0.125 and -0.375 are exact halves.
    assert got == ["2.67 °F", "0.13 °F", "1.00 °F", "1234567.89 °F", "-0.38 °F", "30.00 °F", None]


def test_to_number_rejects_non_numeric_text(spark):
    rows = [(s,) for s in ["12", " 3.5 ", "nan", "NaN", "inf", "1.5d", "err", "-", "", None, "None", "021.5", "-4e2"]]
    got = _one(spark, "s string", rows, to_number(F.col("s")))
    assert got == [12.0, 3.5, None, None, None, None, None, None, None, None, None, 21.5, -400.0]


def test_parse_instant_rules(spark):
    rows = [
        ("2024-10-07T04:00:00Z",), ("2024-10-07T04:00:00.123+00:00",), ("2024-11-03T01:30:00-04:00",),
        ("2024-11-03 01:30:00-05:00",), (" 2024-10-07T04:00:00 ",), ("2024-10-07",), ("2024-02-30T00:00:00Z",),
        ("2024-10-07T24:00:00Z",), ("not-a-time",), ("",), (None,), ("1970-01-01T00:00:00Z",),
        ("2024-10-07T04:00:00.1234567Z",),
    ]
    got = _one(spark, "s string", rows, parse_instant(F.col("s")))
    expected = [
        dt.datetime(2024, 10, 7, 4), dt.datetime(2024, 10, 7, 4, 0, 0, 123000), dt.datetime(2024, 11, 3, 5, 30),
        dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 10, 7, 4), None, None, None, None, None, None,
        dt.datetime(1970, 1, 1), dt.datetime(2024, 10, 7, 4, 0, 0, 123456),
    ]
    assert got == expected


def test_localize_wall_clock_daylight_saving(spark):
    rows = [
        ("2024-03-10 01:59:59",), ("2024-03-10 02:30:00",), ("2024-03-10 03:00:00",),
        ("2024-11-03 01:30:00",), ("2024-11-03 02:00:00",), ("2024-11-03 00:59:59",),
        ("2024-07-01T12:00:00",), ("2024-07-01 12:00",), ("junk",),
    ]
    got = _one(spark, "s string", rows, localize_wall_clock(parse_wall_clock(F.col("s"))))
    assert got == [
        dt.datetime(2024, 3, 10, 6, 59, 59), dt.datetime(2024, 3, 10, 7), dt.datetime(2024, 3, 10, 7),
        None, dt.datetime(2024, 11, 3, 7), dt.datetime(2024, 11, 3, 4, 59, 59),
        dt.datetime(2024, 7, 1, 16), None, None,
    ]
