"""A running hourly extract: every hour is closed on time and filled, even for silent devices.

The clock is the latest arrival so far.  An hour closes once the clock has passed its end by the grace
time; what arrives later for it no longer counts.  Each micro-batch closes the hours that its clock has
passed, for all devices at once, so a device needs no point of its own to get its buckets.

Between micro-batches stay, as tables with one part per micro-batch, the sums of the hours still open
and each device's last closed values: a few rows per device, however long the stream has run.  A
micro-batch reads its predecessor's part and writes its own, so repeating one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import bucket_start
from sensorlake.streaming.points import hourly_means, hourly_parts
from sensorlake.streaming.tables import BATCH, log_writer

HOUR = "INTERVAL 1 HOUR"
PARTS = "device string, time timestamp, n_points long, pm_sum double, pm_n long, temp_sum double, temp_n long"
FILLED = "device string, time timestamp, n_points long, pm_2_5 double, temp_c double"


def _left_by(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the given micro-batch has left in a table; nothing before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(path).where(F.col(BATCH) == batch_id).drop(BATCH)


def close_hours(open_hours: DataFrame, last: DataFrame, closed: dt.datetime) -> DataFrame:
    """Every device's buckets from the one after its ``last`` up to ``closed``, gaps filled with the value before.

    A device without a last bucket begins with its first open hour.
    """
    closing = hourly_means(open_hours.where(F.col("time") <= closed))
    firsts = closing.groupBy("device").agg(F.min("time").alias("first"))
    before = last.select("device", F.col("time").alias("last"), F.col("pm_2_5").alias("last_pm"), F.col("temp_c").alias("last_temp"))
    spans = firsts.join(before, "device", "full").withColumn("from", F.coalesce(F.col("last") + F.expr(HOUR), "first")).where(F.col("from") <= closed)
    grid = spans.select("device", "last_pm", "last_temp", F.explode(F.sequence("from", F.lit(closed), F.expr(HOUR))).alias("time"))
    so_far = Window.partitionBy("device").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    filled = lambda value, start: F.coalesce(F.last(value, ignorenulls=True).over(so_far), start).alias(value)
    return grid.join(closing, ["device", "time"], "left").select(
        "device", "time", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), filled("pm_2_5", "last_pm"), filled("temp_c", "last_temp"))


def extract_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, grace_hours: int) -> None:
    """Add one micro-batch's points to their hours and write out the hours that it closes."""
    keep = lambda df, name: log_writer(f"{table_dir}/{name}")(df, batch_id)
    clock_before = _left_by(spark, f"{table_dir}/clock", "clock timestamp", batch_id - 1)
    keep(clock_before.union(batch.select("received_at")).agg(F.max("clock").alias("clock")), "clock")

    def last_closed(batch_id: int) -> dt.datetime | None:
        past = F.col("clock") - F.make_dt_interval(hours=F.lit(grace_hours + 1), secs=F.lit(0.000001))
        row = _left_by(spark, f"{table_dir}/clock", "clock timestamp", batch_id).select(bucket_start(past, "1h")).first()
        return row[0] if row else None

    closed_before, closed = last_closed(batch_id - 1), last_closed(batch_id)
    hour = bucket_start(F.col("time"), "1h")
    counting = batch.where(F.col("received_at") <= hour + F.make_dt_interval(hours=F.lit(grace_hours + 1)))
    if closed_before:
        counting = counting.where(hour > F.lit(closed_before))
    before = _left_by(spark, f"{table_dir}/open", PARTS, batch_id - 1)
    sums = [F.sum(c).alias(c) for c in ("n_points", "pm_sum", "pm_n", "temp_sum", "temp_n")]
    hours = before.unionByName(hourly_parts(counting)).groupBy("device", "time").agg(*sums).persist()
    try:
        last = _left_by(spark, f"{table_dir}/last", FILLED, batch_id - 1)
        if closed and closed != closed_before:
            keep(close_hours(hours, last, closed), "filled")
            last = _left_by(spark, f"{table_dir}/filled", FILLED, batch_id).where(F.col("time") == F.lit(closed))
        keep(last, "last")
        keep(hours.where(F.col("time") > F.lit(closed)) if closed else hours, "open")
    finally:
        hours.unpersist()


def start_filled_extract(points: DataFrame, table_dir: str, checkpoint_dir: str, grace_hours: int = 1, available_now: bool = True) -> StreamingQuery:
    """Hourly PM2.5 and temperature means per device, each hour written once, when it closes."""
    spark = points.sparkSession
    writer = points.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: extract_batch(spark, batch, batch_id, table_dir, grace_hours)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_filled_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """All closed hours so far: device, time, n_points, pm_2_5 and temp_c."""
    return spark.read.schema(f"{FILLED}, {BATCH} long").parquet(f"{table_dir}/filled").drop(BATCH)
