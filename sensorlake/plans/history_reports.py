"""Report jobs over the stored device history.

Each job takes a Spark session and a data folder holding
``stored_history.parquet`` and returns a DataFrame; report parameters (date
range, metric, device) are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import exposure, reports
from sensorlake.operators.filters import filter_local_dates, metric_series as _metric_series
from sensorlake.schema import LOCAL_TZ, MENU_METRICS, OUTDOOR_DEVICE
from sensorlake.sources import history as store
from sensorlake.tables import read_table

REPORT_START = "2024-06-01"
REPORT_END = "2024-08-31"


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_history")


def summary_report(
    spark: SparkSession, base_dir: str, start=REPORT_START, end=REPORT_END, tz=LOCAL_TZ, include_end_day=False
) -> DataFrame:
    """For every indoor device and a local date range: statistics, worst hour and PM2.5 category.

    The end day contributes only its midnight unless ``include_end_day``.
    """
    return reports.summary_report(_history(spark, base_dir), start, end, tz, include_end_day=include_end_day)


def summary_daily_means(
    spark: SparkSession, base_dir: str, start=REPORT_START, end=REPORT_END, tz=LOCAL_TZ, include_end_day=False
) -> DataFrame:
    """Companion table of the summary: daily means of its rows per device and local date."""
    rows = reports.indoor_devices(filter_local_dates(_history(spark, base_dir), start, end, tz, include_end_day))
    return reports.daily_means(rows, tz)


def format_summary_text(
    spark: SparkSession, base_dir: str, start=REPORT_START, end=REPORT_END, tz=LOCAL_TZ, include_end_day=False
) -> DataFrame:
    """The summary rendered as display text with units."""
    summary = reports.summary_report(_history(spark, base_dir), start, end, tz, include_end_day=include_end_day)
    return reports.format_summary(summary)


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history statistics of every stored device."""
    return reports.summary_stats(_history(spark, base_dir))


def daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily means of the five report metrics per device and local date."""
    return reports.daily_means(_history(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5 per device and local hour of day, pooled over all days."""
    return reports.hourly_profile(_history(spark, base_dir)).select("device", "hour", "n_rows", "mean_pm25")


def peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local hour with the highest mean PM2.5 of each device."""
    return reports.peak_hour(_history(spark, base_dir))


def hourly_heat_index_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean heat index per device and local hour of day."""
    return reports.hourly_heat_index_profile(_history(spark, base_dir))


def heat_index_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat index of every stored reading."""
    return reports.heat_index_readings(_history(spark, base_dir))


def heat_index_dry_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat index of every stored reading with the low-humidity correction."""
    return reports.heat_index_readings(_history(spark, base_dir), dry_adjustment=True)


def device_pm25_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, label and colour of each device from its mean PM2.5."""
    return reports.device_category(_history(spark, base_dir))


def fleet_daily_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily PM2.5 category of every device: a fleet-wide air-quality calendar."""
    return reports.fleet_daily_categories(_history(spark, base_dir))


def indoor_outdoor_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily indoor PM2.5 beside the outdoor sensor's, with their ratio."""
    return reports.indoor_outdoor_daily(_history(spark, base_dir))


def outdoor_influence_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each indoor device's hourly PM2.5 follows the outdoor sensor's, at lags of 0 to 6 hours."""
    return exposure.outdoor_influence(_history(spark, base_dir))


def indoor_outdoor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indoor reading beside the outdoor PM2.5 of the same moment."""
    return exposure.indoor_outdoor_readings(_history(spark, base_dir))


def room_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily air quality per room, following devices as they are moved and renamed."""
    return exposure.room_daily_report(_history(spark, base_dir), read_table(spark, base_dir, "env_points"))


def compare_series(
    spark: SparkSession, base_dir: str, metric="pm_2_5", start="2024-06-01", end="2024-06-30"
) -> DataFrame:
    """Raw indoor series of one metric beside the outdoor sensor's over a local date range."""
    return reports.compare_series(_history(spark, base_dir), metric, start, end)


def compare_hourly(
    spark: SparkSession, base_dir: str, metric="pm_2_5", start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """Hour-of-day profile of one metric per indoor device beside the outdoor sensor's."""
    return reports.compare_hourly(_history(spark, base_dir), metric, start, end)


def metric_comparison_report(
    spark: SparkSession, base_dir: str, start=REPORT_START, end=REPORT_END, metrics=tuple(MENU_METRICS)
) -> DataFrame:
    """Hour-of-day means of each menu metric per indoor device beside the outdoor sensor's."""
    return reports.compare_hourly_metrics(_history(spark, base_dir), start, end, metrics)


def metric_comparison_series(
    spark: SparkSession, base_dir: str, start=REPORT_START, end=REPORT_END, metrics=tuple(MENU_METRICS)
) -> DataFrame:
    """Companion table of the metric comparison: raw series per metric and role, in one scan."""
    return reports.compare_series_metrics(_history(spark, base_dir), start, end, metrics)


def local_time_parts(spark: SparkSession, base_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """Local wall clock, date, hour and UTC offset of every stored reading."""
    return reports.local_time_parts(_history(spark, base_dir), tz)


def readings_in_local_dates(spark: SparkSession, base_dir: str, start="2024-03-09", end="2024-11-03") -> DataFrame:
    """Stored readings between two local dates, the end date contributing its midnight only."""
    return filter_local_dates(_history(spark, base_dir), start, end)


def metric_series(spark: SparkSession, base_dir: str, metric="rh") -> DataFrame:
    """The series of one metric, chosen at run time, for every stored device."""
    return _metric_series(_history(spark, base_dir), metric)


def device_time_span(spark: SparkSession, base_dir: str, tz=LOCAL_TZ) -> DataFrame:
    """First and last reading, rows and local days with data of every stored device."""
    return reports.device_time_span(_history(spark, base_dir), tz)


def list_devices(spark: SparkSession, base_dir: str, outdoor=OUTDOOR_DEVICE) -> DataFrame:
    """Devices offered for reports, ascending."""
    return store.list_devices(_history(spark, base_dir), outdoor)


def load_device_history(spark: SparkSession, base_dir: str, device="node-0a1165738240", store_dir=None) -> DataFrame:
    """One device's history in time order.

    With ``store_dir`` (a history written by the ingest jobs, partitioned by
    device) only that device's folder is read.
    """
    if store_dir is not None:
        from sensorlake.schema import HISTORY_COLUMNS

        history = store.read_history(spark, store_dir, HISTORY_COLUMNS)
    else:
        history = _history(spark, base_dir)
    return store.load_device(history, device)


def export_device_csv(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Write one time-ordered CSV history per device with local times and offsets.

    Returns the exported rows (device, seq, time_text and the values),
    checkpointed to the shared folder so the export and the caller read one
    computed copy.  The CSV folder is a fresh folder below the shared folder
    unless ``output_dir`` is given.
    """
    from sensorlake.session import new_run_dir

    target = output_dir or new_run_dir(spark, "device-csv")
    rows = store.device_csv_rows(_history(spark, base_dir)).checkpoint()
    store.write_device_csv(rows, target)
    return rows
