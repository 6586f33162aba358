"""Streaming ingest of multi-device export files as they arrive.

Each arriving file lands in the source folder as one Parquet file holding its
lines together with the file's path, folder, header and modification time.
Every micro-batch is parsed and normalised exactly like the batch ingest,
reduced to the first row per (device, time) by arrival (modification time,
then path, then line), and merged insert-only into the history store.

Only the stored keys of the batch's devices and time span are read.  New rows
are appended in ranges of device and time, so a micro-batch adds few files to
each device's folder, however many devices it holds.

A replayed micro-batch is harmless: rows whose (device, time) is already
stored are never added again, and each append is committed atomically by the
write job, so a stop at any moment followed by a restart from the checkpoint
loses nothing and inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.dedup import first_per_key
from sensorlake.schema import READING_COLUMNS
from sensorlake.session import new_run_dir
from sensorlake.sources.exports import accepted_readings
from sensorlake.sources.folders import VENDOR_FOLDERS, numbered_lines, raw_lines, split_exports
from sensorlake.sources.history import append_new, history_schema, keys_near
from sensorlake.tables import kept_table

ARRIVAL_ORDER = ["modified_at", "path", "line_no"]

EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def export_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving export files, one Parquet file per export, oldest first."""
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def merge_arrivals(spark: SparkSession, batch: DataFrame, history_dir: str) -> None:
    """Merge one micro-batch of arrived lines insert-only into the history at ``history_dir``."""
    files = batch.select("path", "folder", "header", "modified_at").distinct()
    lines = batch.select("path", "line_no", "line")
    readings = accepted_readings(files, lines, ["mcci"])
    append_new(spark, first_per_key(readings, ["device", "time"], ARRIVAL_ORDER).select(*READING_COLUMNS), history_dir)


def start_mcci_ingest(
    spark: SparkSession, arrivals: DataFrame, history_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest stream; ``history_dir`` must already hold the starting history."""
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: merge_arrivals(spark, batch, history_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def with_mcci_columns(history: DataFrame) -> DataFrame:
    """The history with every column the multi-device exports carry (absent ones null)."""
    have = set(history.columns)
    return history.select(
        *[F.col(c) if c in have else F.lit(None).cast("double").alias(c) for c in READING_COLUMNS]
    )


#: Whose rows a device keeps if several vendors' files name it: the last of these.
OWNERS = ["mcci", "purpleair", "awair"]
ARRIVAL_COLUMNS = {"modified_at": "timestamp", "path": "string", "line_no": "integer"}


def export_folder_stream(spark: SparkSession, root: str, folders=VENDOR_FOLDERS, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the CSV files dropped into ``root/<vendor>``, oldest file first.

    No file is too old to be taken in, unlike with the file source's own limit of a week.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return raw_lines(reader.text(f"{root.rstrip('/')}/{{{','.join(folders)}}}"))


def _owned_schema() -> T.StructType:
    schema = history_schema()
    for name, kind in ARRIVAL_COLUMNS.items():
        schema = schema.add(name, kind)
    return schema.add("owner", "integer")


def _write_owned(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows in ranges of owner, device and time, so that not every task adds a file to every device's folder."""
    order = ["owner", "device", "time"]
    rows = rows.select(*_owned_schema().fieldNames()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("owner", "device").parquet(path)


def create_owned_history(history: DataFrame, path: str) -> None:
    """A history for :func:`start_folder_ingest` that starts with the given rows."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in ARRIVAL_COLUMNS.items()]
    rows = with_mcci_columns(history).select("*", *nothing, F.lit(0).alias("owner"))
    _write_owned(rows, path, "append")


def _read_owned(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(_owned_schema()).parquet(path)
    return stored.withColumn("device", F.coalesce("device", F.lit("")))


def read_owned_history(spark: SparkSession, path: str) -> DataFrame:
    """The history: of every device the rows of its last owner.

    Owners are folders of the store, so finding them reads no values.
    """
    stored = _read_owned(spark, path)
    owners = stored.groupBy("device").agg(F.max("owner").alias("owner"))
    return stored.join(owners, ["device", "owner"]).select(*READING_COLUMNS)


def merge_files(spark: SparkSession, batch: DataFrame, history_dir: str) -> None:
    """Take one micro-batch of files into the history.

    Each vendor's readings are kept apart, so a vendor that takes a device over
    hides its earlier rows without touching them.  Of rows with equal device and
    time the one that arrived first stays.  Should a row arrive that goes before a
    stored one, as with files of equal age, its device's folder is written anew.
    """
    files, lines = split_exports(numbered_lines(batch))
    owner = F.array_position(F.array(*map(F.lit, OWNERS)), F.col("folder")).cast("int") - 1
    keys = ["owner", "device", "time"]
    firsts = first_per_key(accepted_readings(files, lines).withColumn("owner", owner), keys, ARRIVAL_ORDER).drop("folder").persist()
    try:
        stored = _read_owned(spark, history_dir)
        arrival = lambda: F.struct(*ARRIVAL_ORDER)
        near = keys_near(stored, firsts, [*keys, *ARRIVAL_ORDER]).select(*keys, arrival().alias("stored"))
        judged = firsts.join(near, keys, "left").persist()
        earlier = judged.where(F.col("stored").isNotNull() & (arrival() < F.col("stored"))).drop("stored")
        if not earlier.isEmpty():
            folders = earlier.select("owner", "device").distinct()
            rest = stored.join(folders, ["owner", "device"], "left_semi").join(earlier, keys, "left_anti")
            _write_owned(kept_table(rest.unionByName(earlier), new_run_dir(spark, "reordered")), history_dir, "overwrite")
        _write_owned(judged.where(F.col("stored").isNull()), history_dir, "append")
        judged.unpersist()
    finally:
        firsts.unpersist()


def start_folder_ingest(spark: SparkSession, arrivals: DataFrame, history_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Take export files into the history as they are dropped into their folders.

    The result does not depend on how files fall into micro-batches, and a
    repeated micro-batch changes nothing, so the stream may stop and restart at any time.
    """
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: merge_files(spark, batch, history_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
