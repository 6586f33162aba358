"""Fleet health reports over the server's raw points.

Points arrive with ``dev_id``, ``time`` and ``received_at``; copies of a
point may be re-sent later with other values.  Every report here is an
aggregation with map-side partial aggregation, or a window over data already
reduced to a bounded size per device (hour buckets), so a device or a group
of copies holding a large share of all points never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import celsius_to_fahrenheit, nan_to_null
from sensorlake.functions.times import bucket_start, day_start_instant, duration_micros, local_date
from sensorlake.schema import FIELDS, LOCAL_TZ


def as_device(points: DataFrame) -> DataFrame:
    """Name the device tag ``device``."""
    return points.withColumnRenamed("dev_id", "device")


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def temperature_fahrenheit(points: DataFrame) -> DataFrame:
    """Every point's temperature in Fahrenheit next to the Celsius value."""
    return points.select(
        F.col("dev_id").alias("device"), "time", "temp_c", celsius_to_fahrenheit(F.col("temp_c")).alias("temp_f")
    )


def daily_coverage(points: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per device and local day: points, clock hours with data, hours in the day, coverage.

    A clock hour is an hour-long span starting on a whole UTC hour; local
    days of 23 and 25 hours (daylight-saving changes) count as such.
    """
    hours = points.groupBy(
        F.col("dev_id").alias("device"),
        local_date(F.col("time"), tz).alias("date"),
        bucket_start(F.col("time"), "1h").alias("_hour"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    days = hours.groupBy("device", "date").agg(
        F.sum("_n").alias("n_points"), F.count(F.lit(1)).cast("int").alias("hours_with_data")
    )
    day_seconds = _seconds_between(day_start_instant(F.date_add("date", 1), tz), day_start_instant(F.col("date"), tz))
    hours_in_day = F.round(day_seconds / 3600.0).cast("int")
    return days.select(
        "device",
        "date",
        "n_points",
        "hours_with_data",
        hours_in_day.alias("hours_in_day"),
        (F.col("hours_with_data") / hours_in_day).alias("coverage"),
    )


def outage_gaps(points: DataFrame, min_gap: str = "1h") -> DataFrame:
    """Every silence longer than ``min_gap`` between consecutive distinct point times of a device.

    A gap longer than an hour can never lie inside one clock hour, so it runs
    from the last point of one non-empty hour to the first point of the next
    non-empty hour.  Points are reduced to (device, hour, first, last) with a
    partial aggregation first; the ordering window then sees at most one row
    per device-hour, however many points the device sent.
    """
    gap_micros = duration_micros(min_gap)
    if gap_micros < duration_micros("1h"):
        raise ValueError("gaps shorter than the one-hour summary bucket are not supported")
    hours = points.groupBy(F.col("dev_id").alias("device"), bucket_start(F.col("time"), "1h").alias("_hour")).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last")
    )
    ordered = Window.partitionBy("device").orderBy("_hour")
    pairs = hours.select(
        "device", F.lag("_last").over(ordered).alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gap = F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))
    return pairs.where(gap > gap_micros).select(
        "device", "gap_start", "gap_end", (gap / 1_000_000.0).alias("gap_seconds")
    )


def latest_status(points: DataFrame) -> DataFrame:
    """Latest reading per device: last time, and the latest-received copy at that time.

    The last times come from a hash aggregate; only the copies at those times
    are then compared as whole rows.
    """
    last = points.groupBy(F.col("dev_id").alias("device")).agg(F.count(F.lit(1)).alias("n_points"), F.max("time").alias("last_time"))
    same = F.col("dev_id").eqNullSafe(F.col("device")) & F.col("time").eqNullSafe(F.col("last_time"))
    row = F.struct("received_at", "display_name", "v_bat", "boot", "pm_2_5")
    per_device = points.join(last, same).groupBy("device", "n_points", "last_time").agg(F.max_by(row, F.struct("received_at")).alias("_r"))
    return per_device.select(
        "device",
        "n_points",
        "last_time",
        F.col("_r.received_at").alias("last_received_at"),
        F.col("_r.display_name").alias("display_name"),
        F.col("_r.v_bat").alias("v_bat"),
        F.col("_r.boot").alias("boot"),
        F.col("_r.pm_2_5").alias("pm_2_5"),
    )


def duplicate_report(points: DataFrame, fields=FIELDS) -> DataFrame:
    """Repeated and conflicting points per device.

    A time is repeated when it has more than one row, and conflicting when
    its rows differ in any field (null equals null, null differs from any
    number).  Equal rows are counted first, so even a huge group of copies is
    reduced before it moves.
    """
    variants = points.groupBy(F.col("dev_id").alias("device"), "time", *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_time = variants.groupBy("device", "time").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_variants"))
    return per_time.groupBy("device").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_times"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_repeated"),
        F.count(F.when(F.col("_variants") > 1, 1)).alias("n_conflicting"),
    )


def late_arrivals(points: DataFrame, late_after: str = "1h", tz: str = LOCAL_TZ) -> DataFrame:
    """Per device and local day of reading: rows, rows arriving late, worst delay in seconds."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("time"))
    return points.groupBy(F.col("dev_id").alias("device"), local_date(F.col("time"), tz).alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > duration_micros(late_after), 1)).alias("n_late"),
        (F.max(delay) / 1_000_000.0).alias("max_delay_seconds"),
    )


def pm25_percentiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per device.

    ``percentile_approx`` merges per-partition sketches, so the work per
    device is bounded by the sketch size; its rank error is at most
    1/accuracy of the device's value count.
    """
    agg = points.where(F.col("pm_2_5").isNotNull()).groupBy(F.col("dev_id").alias("device")).agg(
        F.count("pm_2_5").alias("n_values"),
        F.percentile_approx("pm_2_5", [0.5, 0.95], accuracy).alias("_p"),
    )
    return agg.select("device", "n_values", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def daily_active_devices(points: DataFrame, rsd: float = 0.01, tz: str = LOCAL_TZ) -> DataFrame:
    """Points and approximate distinct reporting devices per local day (HyperLogLog++)."""
    return points.groupBy(local_date(F.col("time"), tz).alias("date")).agg(
        F.count(F.lit(1)).alias("n_points"), F.approx_count_distinct("dev_id", rsd).alias("active_devices")
    )


def points_as_readings(points: DataFrame, keep: Sequence[str] = ("received_at",)) -> DataFrame:
    """Server points as history readings: device, time, ``keep``, temp_f from temp_c, other fields as named.

    NaN counts as missing; one stored NaN would spoil every mean over it.
    """
    others = [nan_to_null(F.col(f)).alias(f) for f in FIELDS if f != "temp_c"]
    return points.select(
        F.col("dev_id").alias("device"),
        "time",
        *keep,
        celsius_to_fahrenheit(nan_to_null(F.col("temp_c"))).alias("temp_f"),
        *others,
    )
