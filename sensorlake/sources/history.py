"""The device-history store: Parquet partitioned by device, time-ordered.

Writes range-partition on (device, time) before partitioning the output by
device.  A device holding a large share of all rows is then split over many
tasks, each writing a time-ordered file covering its own slice of the
device's time span, instead of landing whole in one task as a hash
repartition by device would do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.times import bucket_start, local_wall_clock, utc_offset_minutes
from sensorlake.operators.filters import indoor_devices
from sensorlake.schema import HISTORY_COLUMNS, LOCAL_TZ, OUTDOOR_DEVICE, READING_COLUMNS
from sensorlake.session import use_utc
from sensorlake.tables import kept_table


def history_schema(columns=READING_COLUMNS) -> T.StructType:
    """Explicit schema: device ids stay strings ('007' must not become 7)."""
    fields = [T.StructField("device", T.StringType()), T.StructField("time", T.TimestampType())]
    fields += [T.StructField(c, T.DoubleType()) for c in columns if c not in ("device", "time")]
    return T.StructType(fields)


def ordered_for_write(df: DataFrame) -> DataFrame:
    """Range-partition on (device, time) and sort each partition the same way."""
    return df.repartitionByRange("device", "time").sortWithinPartitions("device", "time")


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a history partitioned by device, each file ascending in time.

    With ``mode='overwrite'`` and dynamic partition overwrite, only the
    devices present in ``df`` are replaced.
    """
    (
        ordered_for_write(df)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("device")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, columns=READING_COLUMNS) -> DataFrame:
    """Read a history written by :func:`write_history` with its explicit schema.

    An empty device id has no folder name of its own: it is stored in the
    default folder, which would read back as null.
    """
    use_utc(spark)
    schema = history_schema(columns)
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    device = F.coalesce("device", F.lit("")).alias("device")
    return stored.select(*[device if c == "device" else c for c in schema.fieldNames()])


def create_history(spark: SparkSession, path: str, columns=READING_COLUMNS) -> None:
    """Make an empty history at ``path``; one that is there already stays as it is."""
    spark.createDataFrame([], history_schema(columns)).write.mode("append").partitionBy("device").parquet(path)


def has_history(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(folder) and any(s.isDirectory() for s in store.listStatus(folder))


def keys_near(history: DataFrame, batch: DataFrame, columns=("device", "time")) -> DataFrame:
    """Stored keys (device, time) that rows of a batch could repeat, or other ``columns`` of their rows.

    The batch should be persisted or stored, as its devices and their first and last
    times are read first, in one pass.  Their bounds become constant filters on the
    store: device folders outside them are never listed for reading, and files in
    time order are skipped by their statistics.  The same bounds on the device list,
    which is as long as the fleet, let Spark prune the folders between them to the
    devices that the batch holds.
    """
    time = F.unix_micros("time")
    spans = batch.groupBy("device").agg(F.min(time).alias("start"), F.max(time).alias("end")).localCheckpoint()
    bounds = spans.agg(F.min("device").alias("first"), F.max("device").alias("last"), F.min("start").alias("start"), F.max("end").alias("end")).first()
    instant = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
    of_devices = F.col("device").between(F.lit(bounds["first"]), F.lit(bounds["last"]))
    in_span = F.col("time").between(instant(bounds["start"]), instant(bounds["end"]))
    devices = F.broadcast(spans.select("device").where(of_devices))
    return history.select(*columns).where(of_devices & in_span).join(devices, "device", "left_semi")


def append_new(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the batch's rows whose (device, time) the history at ``path`` does not hold yet.

    The batch must be unique on its keys.  Stored rows never change, and the
    append is committed as one, so a repeated batch adds nothing twice.
    """
    batch = batch.persist()
    try:
        new = batch.join(keys_near(read_history(spark, path), batch), ["device", "time"], "left_anti")
        write_history(new, path, mode="append")
    finally:
        batch.unpersist()


def _signature(rows: DataFrame) -> DataFrame:
    """Number and order-free checksum of each device's rows."""
    values = [F.col(c) for c in READING_COLUMNS]
    return rows.groupBy("device").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(*values)).alias("sign"), F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("second_sign"))


def update_history(spark: SparkSession, path: str, merged: DataFrame, rebuilt: DataFrame, work_dir: str) -> DataFrame:
    """Insert ``merged`` rows at new (device, time) and replace the devices in ``rebuilt``, in place.

    The two hold different devices, and each is unique on (device, time).  Only
    new rows and devices with any difference are written.  What is to change
    is first worked out and kept below ``work_dir``, so an update that broke
    off is completed by running it again.

    Returns the account of :func:`sensorlake.plans.exports.update_history_from_folders`.
    """
    keys = ["device", "time"]
    create_history(spark, path)
    stored = read_history(spark, path)
    whole = lambda rows: rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("double").alias(c) for c in READING_COLUMNS])
    merged, rebuilt = whole(merged), whole(rebuilt)
    devices = rebuilt.select("device").distinct()
    before = stored.join(devices, "device", "left_semi")
    new = kept_table(merged.join(keys_near(stored, merged), keys, "left_anti"), f"{work_dir}/new")
    same = _signature(rebuilt).join(_signature(before), ["device", "n", "sign", "second_sign"], "left_semi")
    changed = kept_table(rebuilt.join(same, "device", "left_anti"), f"{work_dir}/rebuilt")

    yes, no = F.lit(1), F.lit(0)
    times = before.select(*keys, yes.alias("was"), no.alias("now")).union(rebuilt.select(*keys, no, yes))
    times = times.groupBy(*keys).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    counts = times.groupBy("device").agg(
        count("was = 1").alias("n_before"), count("now > was").alias("n_added"), count("was > now").alias("n_removed"), F.lit(True).alias("rebuilt"))
    kept = stored.join(devices, "device", "left_anti").groupBy("device").agg(F.count("*").alias("n_before"))
    added = new.groupBy("device").agg(F.count("*").alias("n_added"))
    zero = F.lit(0).cast("long")
    others = kept.join(added, "device", "full").select(
        "device", F.coalesce("n_before", zero).alias("n_before"), F.coalesce("n_added", zero).alias("n_added"), zero.alias("n_removed"), F.lit(False).alias("rebuilt"))
    account = counts.union(others)
    n_after = (F.col("n_before") + F.col("n_added") - F.col("n_removed")).alias("n_after")
    account = kept_table(account.select("device", "n_before", n_after, "n_added", "n_removed", "rebuilt"), f"{work_dir}/account")

    write_history(new, path, mode="append")
    write_history(changed, path)
    return account


def load_device(history: DataFrame, device: str) -> DataFrame:
    """One device's rows with a valid time, ascending in time.

    The device test is on the partition column, so a partitioned store reads
    that device's folder only.  No rows is an empty result, not an error.
    """
    return history.where((F.col("device") == device) & F.col("time").isNotNull()).orderBy("time")


def list_devices(history: DataFrame, outdoor: str = OUTDOOR_DEVICE) -> DataFrame:
    """Devices offered for reports: all but those starting with the outdoor id, ascending."""
    return indoor_devices(history.select("device").distinct(), outdoor).orderBy("device")


def sequence_numbers(df: DataFrame, group: str = "device", time_col: str = "time", bucket: str = "1h") -> DataFrame:
    """Add ``seq``: the 1-based position of each row within its group by time.

    Rows are counted per (group, hour) first; a running sum over those counts
    gives each hour's offset, and a row number inside the hour finishes the
    job.  No window ever holds more than one group-hour, so a group with a
    huge share of all rows is still spread over many tasks.  Rows tied on time
    get distinct, arbitrary positions among themselves.
    """
    hour = bucket_start(F.col(time_col), bucket)
    keyed = df.withColumn("_bucket", hour)
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(time_col)
    return (
        keyed.join(offsets, [group, "_bucket"])
        .withColumn("seq", (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def local_time_text(time: Column, tz: str = LOCAL_TZ) -> Column:
    """Local wall clock with its offset: 'YYYY-MM-DD HH:MM:SS[.ffffff]-04:00'.

    Microseconds appear only when non-zero; the offset tells the two
    occurrences of the repeated autumn hour apart.
    """
    wall = local_wall_clock(time, tz)
    micros = F.pmod(F.unix_micros(time), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    minutes = utc_offset_minutes(time, tz)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((F.abs(minutes) / 60).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod(F.abs(minutes), F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), fraction, sign, hh, F.lit(":"), mm)


def device_csv_rows(history: DataFrame, columns=HISTORY_COLUMNS, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows of the per-device CSV export: device, seq, time_text and the values."""
    values = [c for c in columns if c not in ("device", "time")]
    numbered = sequence_numbers(history.select(*columns))
    return numbered.select("device", "seq", local_time_text(F.col("time"), tz).alias("time_text"), *values)


def write_device_csv(rows: DataFrame, path: str) -> None:
    """One CSV history per device, in a folder named by the device.

    Lines ascend by time (the part files of a folder are in time order),
    header first, no index column, nulls as empty fields.  A very large device
    is written by several tasks in parallel, one part file each.
    """
    (
        rows.repartitionByRange("device", "seq")
        .sortWithinPartitions("device", "seq")
        .drop("seq")
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("device")
        .csv(path)
    )


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version of a history kept in versions, None if there is none.

    Spark marks a folder with ``_SUCCESS`` when all of it is written, so a version
    whose writing broke off is never read.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in store.listStatus(folder)] if store.exists(folder) else []
    named = [p for p in found if p.getName().startswith("version-") and store.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max(named, key=lambda p: p.getName()).toString() if named else None


def next_version(spark: SparkSession, root: str) -> str:
    """A new folder for the version after the newest complete one."""
    newest = newest_version(spark, root)
    number = int(newest.rsplit("version-", 1)[1].split("-")[0]) + 1 if newest else 0
    return f"{root}/version-{number:08d}-{uuid.uuid4().hex}"


def file_spans(spark: SparkSession, history_dir: str) -> DataFrame:
    """First and last time and place of every file of a history: device, file, first, last, file_no.

    Files of a device are numbered by their first time, from 1.
    """
    stored = spark.read.schema(history_schema()).option("basePath", history_dir).parquet(history_dir)
    device = F.coalesce("device", F.lit("")).alias("device")
    spans = stored.groupBy(device, F.col("_metadata.file_path").alias("file")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    return spans.withColumn("file_no", F.row_number().over(Window.partitionBy("device").orderBy("first", "last", "file")))


def overlapping_devices(spark: SparkSession, history_dir: str) -> DataFrame:
    """Devices with files whose times overlap, as appended ones mostly do."""
    in_order = Window.partitionBy("device").orderBy("file_no")
    spans = file_spans(spark, history_dir).withColumn("earlier_last", F.lag("last").over(in_order))
    return spans.where(F.col("first") <= F.col("earlier_last")).select("device").distinct()


def compact_in_place(spark: SparkSession, root: str) -> str:
    """Fold each device's files into one set in time order and switch the history to it.

    ``root`` holds the history in versions.  The new one counts from the moment it
    is complete; until then, and if the run breaks off, readers keep the old
    one, which stays on disk.  Nothing is written if no device's files overlap.
    Merges must not run at the same time.  Returns the current version's folder.
    """
    current = newest_version(spark, root)
    if overlapping_devices(spark, current).isEmpty():
        return current
    target = next_version(spark, root)
    write_history(read_history(spark, current), target)
    return target


def with_file_numbers(spark: SparkSession, history_dir: str) -> DataFrame:
    """The readings of a history with ``file_no``, the place of their file among their device's files."""
    stored = spark.read.schema(history_schema()).option("basePath", history_dir).parquet(history_dir)
    device = F.coalesce("device", F.lit("")).alias("device")
    rows = stored.select(device, *READING_COLUMNS[1:], F.col("_metadata.file_path").alias("file"))
    return rows.join(file_spans(spark, history_dir).select("device", "file", "file_no"), ["device", "file"]).select(*READING_COLUMNS, "file_no")


def compact_history(spark: SparkSession, path: str, target: str, columns=READING_COLUMNS) -> DataFrame:
    """Rewrite a history whose devices have gathered many small appended files.

    Rows are unchanged; ``target`` receives the range-partitioned, time-ordered
    layout of :func:`write_history`.  The source folder is left in place, so a
    reader can switch to ``target`` once the write has committed.
    """
    write_history(read_history(spark, path, columns), target)
    return read_history(spark, target, columns)
