"""Jobs over saved time-series server replies (``query_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import FIELDS
from sensorlake.session import new_run_dir
from sensorlake.sources import responses
from sensorlake.sources.flat_csv import CSV_OPTIONS
from sensorlake.tables import read_table


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_responses")


def check_query_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every saved reply: error, empty or ok, with series and point counts."""
    return responses.reply_status(_replies(spark, base_dir))


def reply_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the conversion: replies carrying an error, with its text."""
    return responses.reply_errors(_replies(spark, base_dir))


def scan_series_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved replies flattened to one row per point and field."""
    return responses.reply_fields(_replies(spark, base_dir))


def convert_saved_responses(spark: SparkSession, base_dir: str, output_dir=None) -> DataFrame:
    """Saved replies flattened to one CSV row per point, device first.

    Writes ``points/`` (standard CSV with a header) and ``errors/`` (replies
    carrying an error) below ``output_dir`` and returns the points as read
    back from the CSV.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    replies = _replies(spark, base_dir)
    target = output_dir or new_run_dir(spark, "replies")
    points = responses.flatten_replies(replies).select("device", "path", "time", *FIELDS)
    out = points.select(
        "device", "path", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("time"), *FIELDS
    )
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{target}/points")
    responses.reply_errors(replies).write.mode("overwrite").parquet(f"{target}/errors")
    schema = T.StructType(
        [T.StructField("device", T.StringType()), T.StructField("path", T.StringType()),
         T.StructField("time", T.TimestampType())]
        + [T.StructField(f, T.DoubleType()) for f in FIELDS]
    )
    back = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(f"{target}/points")
    )
    return back.select("path", "device", "time", *FIELDS)
