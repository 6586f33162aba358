"""A stored table of daily means that is renewed where readings changed.

The table keeps, beside each device-day's means, the number and an order-free checksum of the rows
they come from.  A refresh works the checksums out again, takes new means for the days that differ
and rewrites the months that hold such days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import local_date
from sensorlake.operators.reports import daily_means
from sensorlake.schema import LOCAL_TZ, READING_VALUES
from sensorlake.tables import kept_table

KEYS = ["device", "date"]
MEANS = ["pm_2_5", "temp_f", "rh", "aqi", "heat_index"]
SIGNS = ["n_rows", "sign", "second_sign"]
SCHEMA = "device string, date date, n_rows long, sign long, second_sign long, " + ", ".join(f"{m} double" for m in MEANS) + ", month date"


def day_signatures(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Row count and checksum of every device and local day; absent columns count as null."""
    row = ["time", *(c for c in READING_VALUES if c in history.columns)]
    # A null leaves the hash as it is, so each value is hashed together with its column's number.
    hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(i), c)) for i, c in enumerate(["time", *READING_VALUES]) if c in row]
    return history.groupBy("device", local_date(F.col("time"), tz).alias("date")).agg(
        F.count("*").alias("n_rows"), F.bit_xor(F.xxhash64(*hashed)).alias("sign"), F.bit_xor(F.xxhash64(F.lit(1), *hashed)).alias("second_sign"))


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily means; days that have lost all their readings are not in it."""
    return spark.read.schema(SCHEMA).parquet(path).where("n_rows > 0")


def refresh_daily_table(spark: SparkSession, path: str, history: DataFrame, work_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Bring the daily table at ``path`` up to date with the history; a table not there yet is made.

    Returns the table with ``changed``: whether the day's readings differ from those at the last refresh.
    """
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("month").parquet(path)
    old = read_daily_table(spark, path)
    now = day_signatures(history, tz)
    both = now.join(old.select(*KEYS, *(F.col(c).alias(f"old_{c}") for c in SIGNS)), KEYS, "full")
    same = F.coalesce(F.expr(" and ".join(f"{c} = old_{c}" for c in SIGNS)), F.lit(False))
    days = kept_table(both.select(*KEYS, *SIGNS, (~same).alias("changed"), F.trunc("date", "month").alias("month")), f"{work_dir}/days")

    changed = days.where("changed")
    keyed = history.withColumn("_date", local_date(F.col("time"), tz))
    touched = changed.select("device", F.col("date").alias("_date"))
    means = daily_means(keyed.join(touched, ["device", "_date"], "left_semi").drop("_date"), tz)
    renewed = changed.withColumn("n_rows", F.coalesce("n_rows", F.lit(0))).join(means, KEYS, "left")
    months = changed.select("month").distinct()
    unchanged = old.join(months, "month", "left_semi").join(changed, KEYS, "left_anti")
    columns = [*KEYS, *SIGNS, *MEANS, "month"]
    rows = kept_table(renewed.select(*columns).union(unchanged.select(*columns)), f"{work_dir}/months")
    rows.repartition("month").sortWithinPartitions("month", *KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return read_daily_table(spark, path).join(days.select(*KEYS, "changed"), KEYS)
