"""Keyed result tables maintained by streaming jobs.

A streaming aggregation in update mode emits, per micro-batch, the current
value of every key that changed.  Each micro-batch is appended to a change
log partitioned by batch id; a retried batch overwrites its own partition,
so a replay after a failure or restart never counts twice.  The upserted
table is the newest row of every key in that log (merge on read), and
:func:`compact` folds the log into one snapshot when it grows long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch_id"


def log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to the change log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in a change log."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def read_table(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The upserted table kept in the change log at ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return latest_rows(reader.parquet(path), keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> DataFrame:
    """Write a change log with only the newest row of every key to ``target`` and return its table.

    Rows keep the batch that wrote them, so a stopped stream can go on with
    ``target`` and its old checkpoint, even if it repeats its last batch.
    """
    log = spark.read.parquet(path)
    latest = latest_rows(log.withColumn("_written", F.col(BATCH)), keys).withColumnRenamed("_written", BATCH)
    latest.repartition(BATCH, *keys).sortWithinPartitions(BATCH).write.partitionBy(BATCH).parquet(target)
    return read_table(spark, target, keys)
