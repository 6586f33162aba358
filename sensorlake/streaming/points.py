"""Streaming jobs over server points as they arrive.

Points arrive as files in a folder; each job reads them with a file stream,
keeps its aggregation state in Spark's state store under a checkpoint, and
upserts its results into a keyed table (see :mod:`sensorlake.streaming.tables`).
Without a watermark nothing is ever dropped, however late a point arrives; the
state then holds one entry per result key (device-hour or device), which grows
with the fleet and its time span, not with the number of points.  Deduplication
keeps no streaming state at all: its own output table remembers the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import bucket_start
from sensorlake.operators.dedup import first_per_key
from sensorlake.operators.points import points_as_readings
from sensorlake.schema import FIELDS
from sensorlake.sources.history import append_new
from sensorlake.streaming.exports import with_mcci_columns
from sensorlake.streaming.tables import log_writer, read_table

HOUR_KEYS = ["device", "time"]
MODERATE_LIMIT = 35.4


def point_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Points arriving as Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream_df: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "update", available_now=True) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(
        log_writer(table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def hourly_parts(points: DataFrame) -> DataFrame:
    """Per device and UTC hour: row count and sums and counts of PM2.5 and temperature."""
    return points.groupBy(F.col("dev_id").alias("device"), bucket_start(F.col("time"), "1h").alias("time")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("pm_2_5").alias("pm_sum"),
        F.count("pm_2_5").alias("pm_n"),
        F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_n"),
    )


def hourly_means(parts: DataFrame) -> DataFrame:
    return parts.select(
        "device", "time", "n_points",
        F.try_divide(F.col("pm_sum"), F.col("pm_n").cast("double")).alias("pm_2_5"),
        F.try_divide(F.col("temp_sum"), F.col("temp_n").cast("double")).alias("temp_c"),
    )


def start_hourly_means(points: DataFrame, table_dir: str, checkpoint_dir: str, available_now=True) -> StreamingQuery:
    """Maintain hourly per-device PM2.5 and temperature means, late points included."""
    return _run(hourly_means(hourly_parts(points)), table_dir, checkpoint_dir, available_now=available_now)


def read_hourly_means(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, HOUR_KEYS).select("device", "time", "n_points", "pm_2_5", "temp_c")


def start_pm25_alerts(points: DataFrame, table_dir: str, checkpoint_dir: str, limit: float = MODERATE_LIMIT, available_now=True) -> StreamingQuery:
    """Flag device-hours whose mean PM2.5 exceeds ``limit``; hours that fall back are retracted.

    Every changed hour is logged with its flag, so an hour whose mean drops
    to the limit or below replaces its earlier alert with an inactive row.
    """
    means = hourly_means(hourly_parts(points)).select(
        "device", "time", "pm_2_5", "n_points", (F.col("pm_2_5") > limit).alias("active")
    )
    return _run(means, table_dir, checkpoint_dir, available_now=available_now)


def read_pm25_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    table = read_table(spark, table_dir, HOUR_KEYS)
    return table.where(F.col("active")).select("device", "time", "pm_2_5", "n_points")


def start_last_seen(points: DataFrame, table_dir: str, checkpoint_dir: str, available_now=True) -> StreamingQuery:
    """Per device: latest reading time, latest arrival and point count."""
    seen = points.groupBy(F.col("dev_id").alias("device")).agg(
        F.max("time").alias("last_time"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return _run(seen, table_dir, checkpoint_dir, available_now=available_now)


def read_last_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, ["device"]).select("device", "last_time", "last_received_at", "n_points")


DEDUP_COLUMNS = ["device", "time", "received_at", "display_name", *FIELDS]


def _dedup_schema() -> T.StructType:
    fields = [
        T.StructField("device", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("display_name", T.StringType()),
    ]
    fields += [T.StructField(f, T.DoubleType()) for f in FIELDS]
    return T.StructType(fields + [T.StructField("month", T.DateType())])


def dedup_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    """Append the micro-batch's first arrivals whose (device, time) is not stored yet.

    The stored table is the memory of keys seen: it is partitioned by the UTC
    month of ``time``, and only the months the batch touches are read (their
    list is as long as the calendar, so it goes into the filter).  Keys are
    remembered without expiry at no cost in streaming state, and a replayed
    batch appends nothing twice.
    """
    firsts = (
        first_per_key(batch.select(F.col("dev_id").alias("device"), *DEDUP_COLUMNS[1:]), ["device", "time"], ["received_at"])
        .withColumn("month", F.trunc(F.to_date("time"), "month"))
        .persist()
    )
    try:
        months = [row.month for row in firsts.select("month").distinct().collect()]
        stored = spark.read.schema(_dedup_schema()).parquet(table_dir).select("device", "time", "month")
        seen = stored.where(F.col("month").isin(months))
        new = firsts.join(seen, ["device", "time", "month"], "left_anti")
        new.sortWithinPartitions("month", "device", "time").write.mode("append").partitionBy("month").parquet(table_dir)
    finally:
        firsts.unpersist()


def start_dedup(points: DataFrame, table_dir: str, checkpoint_dir: str, available_now=True) -> StreamingQuery:
    """Keep the first arrival of every (device, time) while points stream in received_at order.

    Within a micro-batch the copy with the smallest ``received_at`` wins;
    across batches the earliest batch wins, so a copy arriving days later is
    still recognised as a repeat.
    """
    spark = points.sparkSession
    spark.createDataFrame([], _dedup_schema()).write.mode("append").partitionBy("month").parquet(table_dir)
    writer = points.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: dedup_batch(spark, batch, table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(_dedup_schema()).parquet(table_dir).select(*DEDUP_COLUMNS)


def start_hourly_means_watermark(
    points: DataFrame, output_dir: str, checkpoint_dir: str, delay: str = "2 hours", available_now=True
) -> StreamingQuery:
    """Hourly per-device PM2.5 means finalised once the event-time watermark passes the hour.

    Each hour is written once, in append mode, after the watermark (latest
    point time seen minus ``delay``) has passed its end; points arriving
    later than that for a finalised hour are dropped by design.
    """
    hours = (
        points.withWatermark("time", delay)
        .groupBy(F.col("dev_id").alias("device"), F.window("time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.avg("pm_2_5").alias("pm_2_5"))
        .select("device", F.col("window.start").alias("time"), "n_points", "pm_2_5")
    )
    writer = hours.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).format("parquet")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def merge_points_batch(spark: SparkSession, batch: DataFrame, history_dir: str) -> None:
    """Insert one micro-batch of points into the history at ``history_dir``; stored keys never change.

    Per (device, time) the batch keeps the copy received first.
    """
    firsts = first_per_key(points_as_readings(batch), ["device", "time"], ["received_at"])
    append_new(spark, with_mcci_columns(firsts), history_dir)


def start_points_into_history(points: DataFrame, history_dir: str, checkpoint_dir: str, available_now=True) -> StreamingQuery:
    """Merge arriving points insert-only into a history store that already holds the starting history."""
    spark = points.sparkSession
    writer = points.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: merge_points_batch(spark, batch, history_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
