"""Jobs that bring stored results up to date from everything that has come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import reports
from sensorlake.operators.daily_table import refresh_daily_table
from sensorlake.operators.filters import filter_local_dates, indoor_devices
from sensorlake.operators.ingest import reply_batch
from sensorlake.plans.exports import consolidate_device_histories
from sensorlake.plans.history_reports import REPORT_END, REPORT_START
from sensorlake.schema import LOCAL_TZ
from sensorlake.session import new_run_dir
from sensorlake.sources.responses import reply_errors
from sensorlake.tables import read_table


def refresh_and_report(
    spark: SparkSession, base_dir: str, output_dir=None, history=None, start=REPORT_START, end=REPORT_END, tz=LOCAL_TZ
) -> DataFrame:
    """Saved server replies and vendor exports into the history, and the summary report over the result.

    Writes ``history/``, ``errors/`` (replies carrying an error) and
    ``daily_means/`` (of the report's rows) below ``output_dir``.  ``history``
    replaces the stored history as the starting point.
    """
    target = output_dir or new_run_dir(spark, "refresh")
    replies = read_table(spark, base_dir, "query_responses")
    new = consolidate_device_histories(spark, base_dir, f"{target}/history", history, late=reply_batch(replies))
    reply_errors(replies).write.mode("overwrite").parquet(f"{target}/errors")
    rows = indoor_devices(filter_local_dates(new, start, end, tz))
    reports.daily_means(rows, tz).write.mode("overwrite").parquet(f"{target}/daily_means")
    return reports.summary_report(new, start, end, tz)


def refresh_daily_means(spark: SparkSession, base_dir: str, table_dir: str, history=None) -> DataFrame:
    """Daily means after a consolidation, renewing only the device-days whose readings changed.

    ``table_dir`` holds the daily table of earlier runs and is made if it doesn't exist.
    """
    new = consolidate_device_histories(spark, base_dir, history=history)
    return refresh_daily_table(spark, table_dir, new, new_run_dir(spark, "daily-means")).select(
        "device", "date", "n_rows", "pm_2_5", "temp_f", "rh", "aqi", "heat_index", "changed")
