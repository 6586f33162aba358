"""Jobs over the vendor export folders: scanning, auditing and ingesting.

The ingest jobs write the resulting history partitioned by device and
time-ordered (a fresh folder below the shared checkpoint folder unless an
``output_dir`` is given) and return it as read back from there.  An ``output_dir``
that holds a history already is brought up to date in place: it takes the stored
history's part, and only what the exports change in it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import ingest
from sensorlake.operators.dedup import first_per_key
from sensorlake.operators.merge import insert_only
from sensorlake.schema import HISTORY_COLUMNS, READING_COLUMNS
from sensorlake.session import new_run_dir
from sensorlake.sources import exports as src
from sensorlake.sources.folders import VENDOR_FOLDERS, read_export_folders
from sensorlake.sources.history import append_new, has_history, history_schema, read_history, update_history, write_history
from sensorlake.tables import read_table


def _exports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "export_files"), read_table(spark, base_dir, "export_lines")


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_history")


def _write_and_read(spark: SparkSession, history: DataFrame, columns, output_dir) -> DataFrame:
    target = output_dir or new_run_dir(spark, "history")
    write_history(history, target)
    return read_history(spark, target, columns)


def scan_csv_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV export line by its own file's header, one row per (line, header name)."""
    return src.scan_long(*_exports(spark, base_dir))


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical name of every header column of every CSV export."""
    files, _ = _exports(spark, base_dir)
    return src.header_mapping(files)


def awair_device_from_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room-monitor device id of each room-monitor export file."""
    files, _ = _exports(spark, base_dir)
    return files.where((F.col("folder") == "awair") & src.is_csv(F.col("path"))).select(
        "path", src.awair_device(F.col("path")).alias("device")
    )


def parse_export_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instant of the time text of every multi-device and outdoor export line."""
    from sensorlake.functions.times import parse_instant

    files, lines = _exports(spark, base_dir)
    df = src.file_lines(files, lines, ["mcci", "purpleair"])
    has_time = F.array_contains("names", F.when(F.col("folder") == "mcci", "time").otherwise("time_stamp"))
    return df.where(has_time).select(
        "path", "line_no", "time_text", parse_instant(F.col("time_text")).alias("time")
    )


def localize_awair_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instant of every room-monitor wall-clock time (ambiguous ones null, skipped ones moved)."""
    from sensorlake.functions.times import localize_wall_clock, parse_wall_clock

    files, lines = _exports(spark, base_dir)
    df = src.file_lines(files, lines, ["awair"])
    wall_clock = F.get(F.col("fields"), 0)
    return df.select(
        "path", "line_no", wall_clock.alias("wall_clock"),
        localize_wall_clock(parse_wall_clock(wall_clock)).alias("time"),
    )


def quarantine_bad_export_rows(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Every export line the ingest jobs reject, with the first reason that applies.

    The rejected lines are written to a quarantine table apart from the
    history and returned as read back from it.
    """
    rejected = src.rejected_lines(*_exports(spark, base_dir))
    target = output_dir or new_run_dir(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("folder").parquet(target)
    back = spark.read.option("basePath", target).parquet(target)
    return back.select("path", "line_no", F.col("folder").cast("string").alias("folder"), "reason", "line")


def export_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: readability, line count and rejections."""
    return src.file_audit(*_exports(spark, base_dir))


def normalize_all_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines of all three vendors as one canonical readings table."""
    readings = src.accepted_readings(*_exports(spark, base_dir))
    return readings.select("path", "line_no", *READING_COLUMNS)


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole row per (device, time) from the normalised readings, first by path and line."""
    readings = normalize_all_exports(spark, base_dir)
    return first_per_key(readings, ["device", "time"], ["path", "line_no"])


def _vendor_batches(spark: SparkSession, files: DataFrame, lines: DataFrame, vendors, run: str) -> dict[str, DataFrame]:
    """Parse and deduplicate the vendors' lines once, write them below ``run``, read each vendor back."""
    target = f"{run}/batch"
    ingest.vendor_batches(files, lines, vendors=vendors).write.partitionBy("folder").parquet(target)
    written = spark.read.schema(history_schema().add("folder", "string")).option("basePath", target).parquet(target)
    return ingest.split_batches(written)


def _update(spark: SparkSession, parts: dict[str, DataFrame], history_dir: str, run: str) -> DataFrame:
    """Take the vendors' batches into the history in place and return the account of what changed."""
    none = next(iter(parts.values())).limit(0)
    rebuilt = ingest.merge_batches(parts.get("purpleair", none), awair=parts.get("awair", none))
    merged = parts.get("mcci", none).join(rebuilt.select("device").distinct(), "device", "left_anti")
    return update_history(spark, history_dir, merged, rebuilt, run)


def _ingest(spark: SparkSession, base_dir: str, output_dir, vendors, columns, history=None, late=None) -> DataFrame:
    run = new_run_dir(spark, "ingest")
    parts = _vendor_batches(spark, *_exports(spark, base_dir), vendors, run)
    if late is not None:
        parts["mcci"] = insert_only(parts["mcci"], late, ingest.KEYS)
    if output_dir and history is None and has_history(spark, output_dir):
        _update(spark, {v: parts[v] for v in vendors}, output_dir, run)
        return read_history(spark, output_dir, columns)
    start = _stored(spark, base_dir) if history is None else history
    merged = ingest.merge_batches(start, **{v: parts[v] for v in vendors})
    return _write_and_read(spark, merged.select(*columns), columns, output_dir or f"{run}/history")


def ingest_mcci_exports(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Merge the multi-device exports insert-only into the stored history."""
    return _ingest(spark, base_dir, output_dir, ["mcci"], READING_COLUMNS)


def ingest_purpleair_exports(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Rebuild the outdoor sensor's history from its exports; other devices unchanged."""
    return _ingest(spark, base_dir, output_dir, ["purpleair"], HISTORY_COLUMNS)


def ingest_awair_exports(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Rebuild every exported room monitor's history from its exports."""
    return _ingest(spark, base_dir, output_dir, ["awair"], HISTORY_COLUMNS)


def consolidate_device_histories(spark: SparkSession, base_dir: str, output_dir=None, history=None, late=None) -> DataFrame:
    """The whole consolidation: multi-device merge, outdoor rebuild, room-monitor rebuild.

    ``history`` replaces the stored history as the starting point (running
    the job again on its own output changes nothing).  ``late`` holds further
    readings, unique on device and time, that join the multi-device batch
    behind all export lines.
    """
    return _ingest(spark, base_dir, output_dir, ["mcci", "purpleair", "awair"], READING_COLUMNS, history, late)


def update_history_from_folders(spark: SparkSession, base_dir: str, output_dir: str, vendors=VENDOR_FOLDERS) -> DataFrame:
    """Bring the history at ``output_dir`` up to date from folders of CSV exports, and tell what changed.

    ``base_dir`` holds one folder of files per vendor.  Multi-device readings
    are appended where their (device, time) is not stored yet; the outdoor
    sensor and the exported room monitors are rebuilt from their exports.  Files
    of devices without a change are left alone, and a history that does not
    exist yet is made.  Running the job again changes nothing.

    Returns one row per device stored before or after: ``n_before`` and
    ``n_after`` rows, ``n_added`` and ``n_removed`` times, and whether it was ``rebuilt``.
    """
    run = new_run_dir(spark, "update")
    parts = _vendor_batches(spark, *read_export_folders(spark, base_dir, vendors), vendors, run)
    return _update(spark, parts, output_dir, run)


def ingest_export_folders(spark: SparkSession, base_dir: str, output_dir: str, vendors=VENDOR_FOLDERS) -> DataFrame:
    """The history at ``output_dir`` after :func:`update_history_from_folders`."""
    update_history_from_folders(spark, base_dir, output_dir, vendors)
    return read_history(spark, output_dir)


def append_mcci_files(spark: SparkSession, files: DataFrame, lines: DataFrame, history_dir: str) -> None:
    """Append the multi-device readings of some files to the history where their (device, time) is new."""
    parts = _vendor_batches(spark, files, lines, ["mcci"], new_run_dir(spark, "append"))
    append_new(spark, parts["mcci"], history_dir)


def consolidation_losses(spark: SparkSession, base_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Values that a consolidation would lose, before it is run: stored ones and multi-device exports' ones."""
    parts = _vendor_batches(spark, *_exports(spark, base_dir), VENDOR_FOLDERS, new_run_dir(spark, "losses"))
    return ingest.consolidation_losses(_stored(spark, base_dir), **parts, tolerance=tolerance)
