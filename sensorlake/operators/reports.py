"""Air-quality reports over device histories, for every device at once.

Reports aggregate sums, counts and extremes per (device, local hour) or
(device, local date) first and roll those up per device, so each report is one
scan plus small aggregations.  Means divide total sums by total counts; hourly
means are never averaged.  The outdoor series enters comparisons through
equi-joins on hour or date with its own small aggregate (24 hours, or one row
per day), never through a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.air_quality import pm25_category, pm25_color, pm25_label
from sensorlake.functions.heat import heat_index
from sensorlake.functions.text import hour_text, two_decimals
from sensorlake.functions.times import local_date, local_hour, local_wall_clock, utc_offset_minutes
from sensorlake.operators.filters import filter_local_dates, indoor_devices, metric_column, outdoor_device
from sensorlake.schema import LOCAL_TZ, MENU_METRICS, OUTDOOR_DEVICE

_MEAN_FIELDS = ["pm_2_5", "temp_f", "rh", "aqi", "heat_index"]


def with_heat_index(df: DataFrame, dry_adjustment: bool = False) -> DataFrame:
    return df.withColumn("heat_index", heat_index(F.col("temp_f"), F.col("rh"), dry_adjustment))


def heat_index_readings(history: DataFrame, dry_adjustment: bool = False) -> DataFrame:
    """Heat index of every reading: device, time, heat_index."""
    return history.select(
        "device", "time", heat_index(F.col("temp_f"), F.col("rh"), dry_adjustment).alias("heat_index")
    )


def local_time_parts(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local wall clock, date, hour and UTC offset of every reading."""
    wall = local_wall_clock(F.col("time"), tz)
    return history.select(
        "device",
        "time",
        wall.cast("timestamp_ntz").alias("local_time"),
        F.to_date(wall).alias("local_date"),
        F.hour(wall).alias("local_hour"),
        utc_offset_minutes(F.col("time"), tz).alias("offset_minutes"),
    )


def _sum_count(name: str, value: Column) -> list[Column]:
    return [F.sum(value).alias(f"_s_{name}"), F.count(value).alias(f"_c_{name}")]


def _mean(name: str) -> Column:
    return F.try_divide(F.col(f"_s_{name}"), F.col(f"_c_{name}").cast("double"))


def _hourly_parts(rows: DataFrame, tz: str) -> DataFrame:
    """Per (device, local hour): row count, sums and counts of the five metrics, PM2.5 extremes."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in _MEAN_FIELDS:
        aggs += _sum_count(name, F.col(name))
    aggs += [F.max("pm_2_5").alias("_max_pm"), F.min("pm_2_5").alias("_min_pm")]
    return with_heat_index(rows).groupBy("device", local_hour(F.col("time"), tz).alias("hour")).agg(*aggs)


def _summary_from_hours(hours: DataFrame) -> DataFrame:
    """Roll hourly parts up per device; peak hour is the earliest hour of highest mean PM2.5."""
    hour_mean = _mean("pm_2_5")
    ranked = F.when(hour_mean.isNotNull(), F.struct(hour_mean.alias("mean"), (-F.col("hour")).alias("neg_hour")))
    aggs = [F.sum("_rows").alias("n_rows")]
    for name in _MEAN_FIELDS:
        aggs += [F.sum(f"_c_{name}").alias(f"_c_{name}"), F.sum(f"_s_{name}").alias(f"_s_{name}")]
    aggs += [
        F.max("_max_pm").alias("max_pm25"),
        F.min("_min_pm").alias("min_pm25"),
        F.max_by("hour", ranked).alias("peak_hour"),
        F.max(ranked).alias("_peak"),
    ]
    per_device = hours.groupBy("device").agg(*aggs)
    return per_device.select(
        "device",
        "n_rows",
        _mean("pm_2_5").alias("avg_pm25"),
        "max_pm25",
        "min_pm25",
        F.col("peak_hour").cast("int").alias("peak_hour"),
        F.col("_peak").getField("mean").alias("peak_mean"),
        _mean("temp_f").alias("avg_temp_f"),
        _mean("rh").alias("avg_rh"),
        _mean("aqi").alias("avg_aqi"),
        _mean("heat_index").alias("avg_heat_index"),
    )


def device_summary(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per device: n_rows, PM2.5 mean/max/min, peak hour and mean, other means."""
    return _summary_from_hours(_hourly_parts(history, tz))


def summary_stats(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Whole-history statistics of every device, the outdoor sensor included."""
    return device_summary(history, tz).select(
        "device", "n_rows", "avg_pm25", "max_pm25", "min_pm25", "avg_temp_f", "avg_rh", "avg_aqi", "avg_heat_index"
    )


def peak_hour(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local hour with the highest mean PM2.5 per device (earliest on a tie) and that mean."""
    return device_summary(history, tz).select("device", "peak_hour", "peak_mean")


def summary_report(
    history: DataFrame,
    start,
    end,
    tz: str = LOCAL_TZ,
    outdoor: str = OUTDOOR_DEVICE,
    include_end_day: bool = False,
) -> DataFrame:
    """The report page's summary for every indoor device over a local date range.

    Statistics, worst hour and PM2.5 category; one row per device with a row
    in range.  The end day contributes only its midnight unless
    ``include_end_day``.
    """
    rows = indoor_devices(filter_local_dates(history, start, end, tz, include_end_day), outdoor)
    summary = device_summary(rows, tz)
    return summary.select(
        "device", "avg_pm25", "max_pm25", "min_pm25", "peak_hour", "avg_temp_f", "avg_rh", "avg_aqi",
        "avg_heat_index",
        pm25_category(F.col("avg_pm25")).alias("category"),
        pm25_color(F.col("avg_pm25")).alias("color"),
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Summary figures as display text with two decimals and units."""
    pm = " µg/m³"
    deg = " °F"
    return summary.select(
        "device",
        pm25_label(F.col("avg_pm25")).alias("status"),
        two_decimals(F.col("avg_pm25"), pm).alias("avg_pm25"),
        two_decimals(F.col("max_pm25"), pm).alias("max_pm25"),
        two_decimals(F.col("min_pm25"), pm).alias("min_pm25"),
        hour_text(F.col("peak_hour")).alias("peak_hour_text"),
        two_decimals(F.col("avg_temp_f"), deg).alias("avg_temp_f"),
        two_decimals(F.col("avg_rh"), " %").alias("avg_rh"),
        two_decimals(F.col("avg_aqi")).alias("avg_aqi"),
        two_decimals(F.col("avg_heat_index"), deg).alias("avg_heat_index"),
    )


def daily_means(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Means of the five report metrics per device and local date; empty days are absent."""
    rows = with_heat_index(history)
    return rows.groupBy("device", local_date(F.col("time"), tz).alias("date")).agg(
        *[F.avg(name).alias(name) for name in _MEAN_FIELDS]
    )


def hourly_profile(history: DataFrame, metric: str = "pm_2_5", tz: str = LOCAL_TZ, mean_name: str = "mean_pm25") -> DataFrame:
    """Mean of a metric per device and local hour 0-23, pooled over days, with the row count."""
    return history.groupBy("device", local_hour(F.col("time"), tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(metric_column(metric)).alias(mean_name)
    )


def hourly_heat_index_profile(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean per-reading heat index per device and local hour."""
    return hourly_profile(history, "heat_index", tz, "mean_heat_index").select("device", "hour", "mean_heat_index")


def device_category(history: DataFrame) -> DataFrame:
    """Category, label and colour of each device from its whole-history mean PM2.5."""
    means = history.groupBy("device").agg(F.avg("pm_2_5").alias("avg_pm25"))
    avg = F.col("avg_pm25")
    return means.select(
        "device", "avg_pm25", pm25_category(avg).alias("category"), pm25_label(avg).alias("label"),
        pm25_color(avg).alias("color"),
    )


def fleet_daily_categories(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Daily PM2.5 category of every device and local date."""
    daily = history.groupBy("device", local_date(F.col("time"), tz).alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("pm_2_5").alias("mean_pm25")
    )
    mean = F.col("mean_pm25")
    return daily.select(
        "device", "date", "n_rows", "mean_pm25", pm25_category(mean).alias("category"), pm25_color(mean).alias("color")
    )


def indoor_outdoor_daily(history: DataFrame, tz: str = LOCAL_TZ, outdoor: str = OUTDOOR_DEVICE) -> DataFrame:
    """Daily mean PM2.5 of each indoor device beside the outdoor sensor's and their ratio."""
    date = local_date(F.col("time"), tz).alias("date")
    inside = indoor_devices(history, outdoor).groupBy("device", date).agg(F.avg("pm_2_5").alias("indoor_pm25"))
    outside = outdoor_device(history, outdoor).groupBy(date).agg(F.avg("pm_2_5").alias("outdoor_pm25"))
    joined = inside.join(outside, "date", "left")
    return joined.select(
        "device", "date", "indoor_pm25", "outdoor_pm25",
        F.try_divide(F.col("indoor_pm25"), F.when(F.col("outdoor_pm25") != 0, F.col("outdoor_pm25"))).alias("io_ratio"),
    )


def compare_series(
    history: DataFrame, metric: str, start, end, tz: str = LOCAL_TZ, outdoor: str = OUTDOOR_DEVICE
) -> DataFrame:
    """Raw indoor and outdoor series of one metric over a local date range, each on its own times."""
    rows = filter_local_dates(history, start, end, tz)
    device = F.col("device")
    role = F.when(device == outdoor, F.lit("outdoor")).when(~F.startswith(device, F.lit(outdoor)), F.lit("indoor"))
    return rows.select(role.alias("role"), "device", "time", metric_column(metric).alias("value")).where(
        F.col("role").isNotNull()
    )


def compare_series_metrics(
    history: DataFrame,
    start,
    end,
    metrics: Sequence[str] = MENU_METRICS,
    tz: str = LOCAL_TZ,
    outdoor: str = OUTDOOR_DEVICE,
) -> DataFrame:
    """Raw indoor and outdoor series of several metrics in one scan: metric, role, device, time, value."""
    rows = filter_local_dates(history, start, end, tz)
    device = F.col("device")
    role = F.when(device == outdoor, F.lit("outdoor")).when(~F.startswith(device, F.lit(outdoor)), F.lit("indoor"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), metric_column(m).alias("value")) for m in metrics]))
    return (
        rows.select(role.alias("role"), "device", "time", values.alias("m"))
        .where(F.col("role").isNotNull())
        .select(F.col("m.metric").alias("metric"), "role", "device", "time", F.col("m.value").alias("value"))
    )


def _hour_grid_join(indoor: DataFrame, outdoor_hours: DataFrame) -> DataFrame:
    """Each indoor device against the 24 local hours; keep hours seen on either side."""
    devices = indoor.select("device").distinct()
    grid = devices.select("device", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    joined = grid.join(indoor, ["device", "hour"], "left").join(F.broadcast(outdoor_hours), "hour", "left")
    return joined.where(F.col("_in_rows").isNotNull() | F.col("_out_rows").isNotNull())


def compare_hourly_metrics(
    history: DataFrame,
    start,
    end,
    metrics: Sequence[str] = MENU_METRICS,
    tz: str = LOCAL_TZ,
    outdoor: str = OUTDOOR_DEVICE,
) -> DataFrame:
    """Hour-of-day means of each metric for every indoor device beside the outdoor sensor's.

    One row per (device, metric, local hour) for hours in which the device or
    the outdoor sensor has a row in range.  The outdoor side has at most 24
    rows, so broadcasting it is bounded by construction.
    """
    metrics = list(metrics)
    cols = {m: metric_column(m) for m in metrics}
    rows = filter_local_dates(history, start, end, tz).withColumn("hour", local_hour(F.col("time"), tz))

    def parts(df: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(f"_{prefix}_rows")]
        for i, m in enumerate(metrics):
            aggs.append(F.avg(cols[m]).alias(f"_{prefix}_{i}"))
        return df.groupBy(*keys).agg(*aggs)

    inside = parts(indoor_devices(rows, outdoor), "in", ["device", "hour"])
    outside = parts(outdoor_device(rows, outdoor), "out", ["hour"])
    joined = _hour_grid_join(inside, outside)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"_in_{i}").alias("indoor_mean"), F.col(f"_out_{i}").alias("outdoor_mean"))
            for i, m in enumerate(metrics)
        ])
    ).alias("m")
    return joined.select("device", "hour", stacked).select(
        "device", F.col("m.metric").alias("metric"), F.col("hour").cast("int").alias("hour"),
        F.col("m.indoor_mean").alias("indoor_mean"), F.col("m.outdoor_mean").alias("outdoor_mean"),
    )


def compare_hourly(
    history: DataFrame, metric: str, start, end, tz: str = LOCAL_TZ, outdoor: str = OUTDOOR_DEVICE
) -> DataFrame:
    """Hour-of-day profile of one metric per indoor device beside the outdoor sensor's."""
    return compare_hourly_metrics(history, start, end, [metric], tz, outdoor).select(
        "device", "hour", "indoor_mean", "outdoor_mean"
    )


def device_time_span(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per device: first and last reading, row count and distinct local days with data.

    These bound the date range a report can be asked for.  Rows are reduced
    per (device, local date) first, so the distinct-day count never needs a
    distinct aggregate over raw rows.
    """
    days = history.groupBy("device", local_date(F.col("time"), tz).alias("date")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("time").alias("_first"), F.max("time").alias("_last")
    )
    return days.groupBy("device").agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
    )
