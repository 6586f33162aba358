"""Vendor CSV exports, held as a file table and a line table.

``files`` has one row per file found in the export folders (``path``,
``folder``, ``header`` = the first line, ``modified_at``); ``lines`` has one
row per data line (``path``, ``line_no``, ``line``).  Every line is read
against its own file's header: header names are turned into an array once per
file, and each field is looked up by its name's position in that array.  Files
whose headers differ in column set or order therefore never shift values, and
no per-header re-read is needed.

All header work happens on the file table, which has one row per file; the
line table meets it in a single equi-join on ``path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import celsius_to_fahrenheit, to_number
from sensorlake.functions.times import localize_wall_clock, parse_instant, parse_wall_clock, wall_clock_kind
from sensorlake.schema import LOCAL_TZ, OUTDOOR_DEVICE, READING_VALUES, VENDOR_RENAMES, VENDOR_TIME_COLUMN

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("no_device_column", "bad_time", "ambiguous_time", "empty_device")


def is_csv(path: Column) -> Column:
    """Only files whose name ends in '.csv' (case-sensitive) are exports."""
    return F.endswith(path, F.lit(".csv"))


def header_names(header: Column) -> Column:
    """Header split on commas; an empty last name (trailing comma) is dropped."""
    raw = F.split(F.coalesce(header, F.lit("")), ",", -1)
    return F.when(F.element_at(raw, -1) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)


def canonical_name(folder: Column, name: Column) -> Column:
    """Canonical column name of a header name, following the folder's renames.

    Names a vendor does not rename pass through lower-cased with dots as
    underscores.  Matching is exact.
    """
    expr = None
    for vendor, renames in VENDOR_RENAMES.items():
        for source, target in renames.items():
            cond = (folder == vendor) & (name == source)
            expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lower(F.regexp_replace(name, r"\.", "_")))


def file_stem(path: Column) -> Column:
    """File name after the last '/', without a final '.csv'."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.csv$", "")


def awair_device(path: Column) -> Column:
    """Room-monitor device id from its export file name.

    Every '(digits)' group is removed and blanks at both ends trimmed, so
    repeated downloads ('Room 7 (1) .csv') fold into one device ('Room 7').
    Inner blanks, case, '+' and accents are kept.
    """
    return F.trim(F.regexp_replace(file_stem(path), r"\([0-9]+\)", ""))


def prepared_files(files: DataFrame) -> DataFrame:
    """Export files with their header names, canonical names and readability.

    Columns: path, folder, modified_at, csv, names, canonical, has_device,
    readable.  A file is readable when it is a CSV file and, for the
    multi-device exports, its header has a device column.
    """
    names = header_names(F.col("header"))
    return (
        files.select("path", "folder", "modified_at", "header")
        .withColumn("csv", is_csv(F.col("path")))
        .withColumn("names", names)
        .withColumn("canonical", F.transform("names", lambda n: canonical_name(F.col("folder"), n)))
        .withColumn("has_device", F.array_contains("names", "device"))
        .withColumn("device_position", F.array_position("canonical", F.lit("device")).cast("int"))
        .withColumn(
            "positions",
            F.array(*[F.array_position("canonical", F.lit(n)).cast("int") for n in READING_VALUES]),
        )
        .withColumn("readable", F.col("csv") & ((F.col("folder") != "mcci") | F.col("has_device")))
    )


def field(names: Column, fields: Column, name: str) -> Column:
    """The field of a line under a header name; null if absent or the line is short."""
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def _time_source(folder: Column) -> Column:
    expr = None
    for vendor, column in VENDOR_TIME_COLUMN.items():
        expr = F.when(folder == vendor, F.lit(column)) if expr is None else expr.when(folder == vendor, F.lit(column))
    return expr


def file_lines(files: DataFrame, lines: DataFrame, folders=None) -> DataFrame:
    """Data lines of CSV export files joined to their file's header arrays.

    Adds ``fields`` (the line split on commas, trailing empty fields kept) and
    ``time_text`` (the vendor's time field as written).
    """
    prepared = prepared_files(files).where(F.col("csv"))
    if folders is not None:
        prepared = prepared.where(F.col("folder").isin(list(folders)))
    joined = lines.select("path", "line_no", "line").join(prepared, "path")
    fields = F.split(F.col("line"), ",", -1)
    time_pos = F.array_position(F.col("names"), _time_source(F.col("folder"))).cast("int")
    return joined.withColumn("fields", fields).withColumn("time_text", F.get(F.col("fields"), time_pos - 1))


def scan_long(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (data line, header name) with the raw field text.

    Columns: path, line_no, position (1-based), column (as written), value
    (as written; empty string if empty, null if the line is too short).
    Fields beyond the header are ignored.
    """
    joined = file_lines(files, lines)
    return joined.select(
        "path", "line_no", "fields", F.posexplode("names").alias("_pos", "column")
    ).select(
        "path",
        "line_no",
        (F.col("_pos") + 1).alias("position"),
        "column",
        F.get(F.col("fields"), F.col("_pos")).alias("value"),
    )


def header_mapping(files: DataFrame) -> DataFrame:
    """One row per non-empty header name of each CSV file: path, position, source, canonical."""
    prepared = prepared_files(files).where(F.col("csv"))
    return (
        prepared.select("path", "folder", F.posexplode("names").alias("_pos", "source"))
        .where(F.col("source") != "")
        .select(
            "path",
            (F.col("_pos") + 1).alias("position"),
            "source",
            canonical_name(F.col("folder"), F.col("source")).alias("canonical"),
        )
    )


def classified_lines(files: DataFrame, lines: DataFrame, tz: str = LOCAL_TZ, outdoor: str = OUTDOOR_DEVICE) -> DataFrame:
    """Every data line of a CSV export with its device, instant and reject reason.

    Columns: path, folder, line_no, line, modified_at, readable, time_text,
    device, time, reason (null for accepted lines) and the canonical value
    columns.  Time rules per folder: the multi-device and outdoor exports use
    ISO-8601 instants (no zone means UTC); room monitors use New York wall
    clock, ambiguous autumn times are rejected and skipped spring times move
    to the end of the gap.

    The parse steps are separate projections so that each costly expression
    is evaluated once per line.  Device, time and reason leave theirs as the one
    element of an array: a later filter on them would otherwise be worked out
    from the text again.  Numbers are read in one loop over the fields, as code
    written out for every column grows too long to be compiled.
    """
    folder = F.col("folder")
    awair = folder == "awair"
    df = (
        file_lines(files, lines)
        .withColumn("_wall", F.when(awair, parse_wall_clock(F.col("time_text"))))
        .withColumn("_instant", F.when(~awair, parse_instant(F.col("time_text"))))
        .withColumn("_raw_device", F.get(F.col("fields"), F.col("device_position") - 1))
    )
    df = df.withColumn("_kind", wall_clock_kind(F.col("_wall"), tz))
    time = F.when(awair, localize_wall_clock(F.col("_wall"), tz, F.col("_kind"))).otherwise(F.col("_instant"))
    parsed = F.when(awair, F.col("_wall").isNotNull()).otherwise(F.col("_instant").isNotNull())
    raw_device = F.col("_raw_device")
    device = (
        F.when(folder == "mcci", raw_device)
        .when(folder == "purpleair", F.lit(outdoor))
        .when(awair, awair_device(F.col("path")))
    )
    empty_device = raw_device.isNull() | (F.trim(raw_device) == "")
    reason = (
        F.when((folder == "mcci") & ~F.col("has_device"), F.lit("no_device_column"))
        .when(~parsed, F.lit("bad_time"))
        .when(awair & (F.col("_kind") == "ambiguous"), F.lit("ambiguous_time"))
        .when((folder == "mcci") & empty_device, F.lit("empty_device"))
    )
    df = df.select(
        "path", "folder", "line_no", "line", "modified_at", "readable", "time_text", "fields", "positions",
        F.inline(F.array(F.struct(device.alias("device"), time.alias("time"), reason.alias("reason")))),
    ).withColumn("numbers", F.transform("positions", lambda p: to_number(F.get(F.col("fields"), p - 1))))
    values = []
    for i, name in enumerate(READING_VALUES):
        number = F.col("numbers")[i]
        if name == "temp_f":
            number = F.when(folder == "mcci", celsius_to_fahrenheit(number)).otherwise(number)
        values.append(number.alias(name))
    return df.select(
        "path", "folder", "line_no", "line", "modified_at", "readable", "time_text", "device", "time", "reason",
        *values,
    )


def accepted_readings(files: DataFrame, lines: DataFrame, folders=None, tz: str = LOCAL_TZ) -> DataFrame:
    """Accepted lines as canonical readings: folder, path, line_no, modified_at, device, time, values.

    Repeated lines and repeated (device, time) are all kept.
    """
    df = classified_lines(files, lines, tz)
    if folders is not None:
        df = df.where(F.col("folder").isin(list(folders)))
    return df.where(F.col("reason").isNull()).select(
        "folder", "path", "line_no", "modified_at", "device", "time", *READING_VALUES
    )


def rejected_lines(files: DataFrame, lines: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Lines the ingest jobs reject, with the first reason that applies."""
    return (
        classified_lines(files, lines, tz)
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "folder", "reason", "line")
    )


def file_audit(files: DataFrame, lines: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per export file: whether ingest reads it, its lines and its rejections."""
    per_file = (
        classified_lines(files, lines, tz)
        .groupBy("path")
        .agg(
            F.count(F.when(F.col("reason") == "bad_time", 1)).alias("n_bad_time"),
            F.count(F.when(F.col("reason") == "ambiguous_time", 1)).alias("n_ambiguous"),
            F.count(F.when(F.col("reason") == "empty_device", 1)).alias("n_no_device"),
        )
    )
    line_counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    prepared = prepared_files(files)
    zero = F.lit(0).cast("bigint")
    out = prepared.join(line_counts, "path", "left").join(per_file, "path", "left")
    readable = F.col("readable")
    n_lines = F.coalesce(F.col("n_lines"), zero)
    n_bad = F.when(readable, F.coalesce(F.col("n_bad_time"), zero)).otherwise(zero)
    n_amb = F.when(readable, F.coalesce(F.col("n_ambiguous"), zero)).otherwise(zero)
    n_nodev = F.when(readable, F.coalesce(F.col("n_no_device"), zero)).otherwise(zero)
    return out.select(
        "path",
        "folder",
        F.col("csv").alias("is_csv"),
        readable.alias("readable"),
        n_lines.alias("n_lines"),
        n_bad.alias("n_bad_time"),
        n_amb.alias("n_ambiguous"),
        n_nodev.alias("n_no_device"),
        F.when(readable, n_lines - n_bad - n_amb - n_nodev).otherwise(zero).alias("n_accepted"),
    )
