"""Row selections on time, tags and device ids.

Every time bound is a constant expression compared with the raw ``time``
column, so Catalyst folds it and the Parquet scan receives it as a pushed
filter (a bound on a converted time column would not be pushed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.heat import heat_index
from sensorlake.functions.times import duration_micros, instant, local_midnight, localize_site_clock
from sensorlake.schema import LOCAL_TZ, MENU_METRICS, OUTDOOR_DEVICE


def _as_instant(value) -> Column:
    if value is None:
        raise ValueError("a time bound is required")
    return value if isinstance(value, Column) else instant(value)


def _as_date(value) -> dt.date:
    if value is None:
        raise ValueError("a start and an end date are required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_local_dates(
    df: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    tz: str = LOCAL_TZ,
    include_end_day: bool = False,
    time_col: str = "time",
) -> DataFrame:
    """Rows with start 00:00 <= time <= end 00:00, local time in ``tz``.

    The end day contributes only its midnight instant, so start = end keeps a
    single instant.  With ``include_end_day`` the upper bound becomes
    ``time < next local midnight`` instead.
    """
    start, end = _as_date(start), _as_date(end)
    lo = local_midnight(start, tz)
    t = F.col(time_col)
    if include_end_day:
        return df.where((t >= lo) & (t < local_midnight(end + dt.timedelta(days=1), tz)))
    return df.where((t >= lo) & (t <= local_midnight(end, tz)))


def filter_utc_range(df: DataFrame, time1, time2, time_col: str = "time") -> DataFrame:
    """Half-open absolute range ``time1 <= time < time2``; an inverted range is empty."""
    t = F.col(time_col)
    return df.where((t >= _as_instant(time1)) & (t < _as_instant(time2)))


def filter_lookback(df: DataFrame, lookback="1d", as_of=None, time_col: str = "time") -> DataFrame:
    """``as_of - lookback < time <= as_of``; ``as_of`` defaults to the current time.

    ``lookback`` is a typed duration such as '36d', '2h' or a timedelta.
    """
    end = F.current_timestamp() if as_of is None else _as_instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(duration_micros(lookback)))
    t = F.col(time_col)
    return df.where((t > start) & (t <= end))


def filter_predicate(df: DataFrame, predicate: Column | str) -> DataFrame:
    """A caller's predicate, as a Column or a Spark SQL expression, applied before aggregation."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def indoor_devices(df: DataFrame, outdoor: str = OUTDOOR_DEVICE, device_col: str = "device") -> DataFrame:
    """Leave out every device whose id starts with the outdoor id."""
    return df.where(~F.startswith(F.col(device_col), F.lit(outdoor)))


def outdoor_device(df: DataFrame, outdoor: str = OUTDOOR_DEVICE, device_col: str = "device") -> DataFrame:
    return df.where(F.col(device_col) == outdoor)


def metric_column(metric: str) -> Column:
    """Column of a menu metric; the heat index is computed per row."""
    if metric not in MENU_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(MENU_METRICS)}")
    if metric == "heat_index":
        return heat_index(F.col("temp_f"), F.col("rh"))
    return F.col(metric).cast("double")


def localize_sites(readings: DataFrame, zone: str = "zone", wall_clock: str = "wall_clock") -> DataFrame:
    """Add ``time``, the instant of a naive wall clock in the zone that each row names."""
    return readings.withColumn("time", localize_site_clock(F.col(wall_clock).cast("timestamp"), F.col(zone)))


def metric_series(df: DataFrame, metric: str) -> DataFrame:
    """(device, time, value) for a metric chosen at run time; unknown names raise."""
    return df.select("device", "time", metric_column(metric).alias("value"))
