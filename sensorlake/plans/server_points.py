"""Jobs over the time-series server's points (``env_points``).

Selections, bucketed means with gap filling, extraction to CSV, fleet health
reports and the insert-only merge of points into the stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import exposure
from sensorlake.operators import points as pts
from sensorlake.operators.buckets import bucket_aggregate, bucket_means, drop_empty_buckets, fill_buckets, fill_gaps
from sensorlake.operators.filters import filter_lookback, filter_predicate, filter_utc_range
from sensorlake.operators.ingest import merge_points
from sensorlake.schema import FIELDS
from sensorlake.session import new_run_dir
from sensorlake.sources.flat_csv import read_points_csv, write_points_csv
from sensorlake.sources.history import read_history, write_history
from sensorlake.tables import read_table

UTC = dt.timezone.utc
RANGE_START = "2024-10-07T00:00:00Z"
RANGE_END = "2024-10-21T23:59:59Z"
AS_OF = "2024-12-01T00:00:00Z"
FILL_START = dt.datetime(2024, 10, 7, tzinfo=UTC)
FILL_END = dt.datetime(2024, 10, 14, tzinfo=UTC)


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "env_points")


def temperature_fahrenheit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point's Celsius temperature converted to Fahrenheit."""
    return pts.temperature_fahrenheit(_points(spark, base_dir))


def readings_in_utc_range(spark: SparkSession, base_dir: str, time1=RANGE_START, time2=RANGE_END) -> DataFrame:
    """Points in a half-open absolute UTC range."""
    return filter_utc_range(_points(spark, base_dir), time1, time2)


def readings_in_lookback(spark: SparkSession, base_dir: str, lookback="36d", as_of=AS_OF) -> DataFrame:
    """Points within a look-back before a fixed as-of time."""
    return filter_lookback(_points(spark, base_dir), lookback, as_of)


def readings_by_predicate(
    spark: SparkSession,
    base_dir: str,
    predicate="dev_id = 'node-0a1165738240' AND time >= TIMESTAMP'2024-06-01 04:00:00Z' AND time < TIMESTAMP'2024-09-01 04:00:00Z'",
    lookback="120d",
    as_of=AS_OF,
) -> DataFrame:
    """Points matching a caller's predicate AND a look-back window."""
    return filter_lookback(filter_predicate(_points(spark, base_dir), predicate), lookback, as_of)


def bucket_means_millisecond(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each field per device and one-millisecond bucket (the server's default grouping)."""
    return bucket_means(pts.as_device(_points(spark, base_dir)), FIELDS, "1ms")


def bucket_means_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each field per device and UTC hour, with the point count."""
    df = bucket_means(pts.as_device(_points(spark, base_dir)), FIELDS, "1h", count_col="n_points")
    return df.select("device", "time", "n_points", *FIELDS)


def bucket_by_display_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily PM2.5 and temperature means grouped by the display-name tag."""
    df = bucket_means(_points(spark, base_dir), ["pm_2_5", "temp_c"], "1d", keys=["display_name"], count_col="n_points")
    return df.select("display_name", "time", "n_points", "pm_2_5", "temp_c")


def bucket_scaled_expression(
    spark: SparkSession, base_dir: str, select_list=("mean(pm_2_5) * 2.5 as pm25_scaled", "rh", "temp_c"), width="1d"
) -> DataFrame:
    """Caller-written aggregate expressions mixed with bare fields, per device and UTC day."""
    return bucket_aggregate(pts.as_device(_points(spark, base_dir)), list(select_list), width)


def _fill(spark: SparkSession, base_dir: str, method: str) -> DataFrame:
    points = pts.as_device(_points(spark, base_dir))
    return fill_buckets(points, "pm_2_5", FILL_START, FILL_END, "1h", method).select("device", "time", "value")


def fill_none(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly PM2.5 means over a fixed week, buckets without a value left out."""
    return _fill(spark, base_dir, "none")


def fill_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly PM2.5 means over a fixed week on a complete grid, empty buckets null."""
    return _fill(spark, base_dir, "null")


def fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly PM2.5 means over a fixed week on a complete grid, empty buckets zero."""
    return _fill(spark, base_dir, "constant")


def fill_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly PM2.5 means over a fixed week, gaps carrying the last value forward."""
    return _fill(spark, base_dir, "previous")


def fill_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly PM2.5 means over a fixed week, gaps interpolated linearly."""
    return _fill(spark, base_dir, "linear")


def extract_series(
    spark: SparkSession, points: DataFrame, width="1ms", items=FIELDS, output_dir=None, tags=("device",), fill="none", start=None, end=None
) -> DataFrame:
    """Bucket, fill, export as CSV and return the exported rows.

    ``items`` are fields or aggregate expressions, as in ``bucket_aggregate``; ``tags`` are the
    columns to group by.  ``fill`` none leaves out empty buckets; any other rule fills each column
    by itself over ``start <= time < end``.  The rows are read back from the CSV just written, so
    the caller sees exactly what was exported and the aggregation runs once.
    """
    buckets = bucket_aggregate(pts.as_device(points), items, width, tags)
    columns = [c for c in buckets.columns if c not in (*tags, "time")]
    filled = drop_empty_buckets(buckets, columns) if fill == "none" else fill_gaps(buckets, columns, start, end, width, fill, keys=tags)
    target = output_dir or new_run_dir(spark, "extract")
    write_points_csv(filled.select(*tags, "time", *columns), target)
    return read_points_csv(spark, target, columns, tags)


def extract_filled_expressions(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Ten-minute means and a scaled PM2.5 per device and display name, gaps interpolated, exported as CSV."""
    return extract_series(
        spark,
        filter_utc_range(_points(spark, base_dir), RANGE_START, RANGE_END),
        width="10m",
        items=["mean(pm_2_5) * 2.5 as pm25_scaled", "rh", "temp_c"],
        output_dir=output_dir,
        tags=("device", "display_name"),
        fill="linear",
        start=dt.datetime.fromisoformat(RANGE_START),
        end=dt.datetime.fromisoformat(RANGE_END),
    )


def extract_series_range(
    spark: SparkSession, base_dir: str, time1=RANGE_START, time2=RANGE_END, width="1ms", output_dir=None
) -> DataFrame:
    """Millisecond-bucket means of the sixteen fields over an absolute UTC range, exported as CSV."""
    points = filter_utc_range(_points(spark, base_dir), time1, time2)
    return extract_series(spark, points, width, FIELDS, output_dir)


def extract_series_lookback(
    spark: SparkSession, base_dir: str, lookback="1d", as_of=AS_OF, width="1ms", output_dir=None
) -> DataFrame:
    """Millisecond-bucket means of the sixteen fields over a look-back ending at ``as_of``, exported as CSV."""
    points = filter_lookback(_points(spark, base_dir), lookback, as_of)
    return extract_series(spark, points, width, FIELDS, output_dir)


def device_daily_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with data per device and local day."""
    return pts.daily_coverage(_points(spark, base_dir))


def device_outage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silence longer than an hour between consecutive points of a device."""
    return pts.outage_gaps(_points(spark, base_dir))


def pm25_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of hours in which a device's mean PM2.5 lies above the Moderate band."""
    return exposure.pm25_episodes(_points(spark, base_dir))


def device_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reading of every device."""
    return pts.latest_status(_points(spark, base_dir))


def duplicate_points_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and conflicting points per device."""
    return pts.duplicate_report(_points(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late arrivals and worst delay per device and local day."""
    return pts.late_arrivals(_points(spark, base_dir))


def pm25_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per device."""
    return pts.pm25_percentiles(_points(spark, base_dir))


def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of reporting devices per local day."""
    return pts.daily_active_devices(_points(spark, base_dir))


def merge_points_into_history(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Insert server points into the stored history; stored device-times never change.

    The merged history is written partitioned by device to ``output_dir`` (a
    fresh folder below the shared folder by default) and returned as read
    from there.
    """
    history = read_table(spark, base_dir, "stored_history")
    merged = merge_points(history, _points(spark, base_dir))
    target = output_dir or new_run_dir(spark, "history")
    write_history(merged, target)
    return read_history(spark, target)
