"""Flat CSV export of extracted server points.

The export is standard CSV with a header: ``device`` first, then ``time``
as an ISO-8601 UTC instant with milliseconds, then each field under the
server's own name ('pm.2.5', 'TVOC', ...).  Nulls are empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schema import SNAKE_TO_SERVER
from sensorlake.session import use_utc

#: Standard CSV that keeps blanks at the ends of values and doubles quotes inside them.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def write_points_csv(df: DataFrame, path: str) -> None:
    """Write tags, time and fields in the given order, with the server's field names restored."""
    time = F.date_format("time", _TIME_FORMAT).alias("time")
    out = df.select(*[time if c == "time" else F.col(c).alias(SNAKE_TO_SERVER.get(c, c)) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").csv(path)


def read_points_csv(spark: SparkSession, path: str, fields, tags=("device",)) -> DataFrame:
    """Read an export written by :func:`write_points_csv` back under snake-case names."""
    use_utc(spark)
    schema = T.StructType(
        [T.StructField(tag, T.StringType()) for tag in tags]
        + [T.StructField("time", T.TimestampType())]
        + [T.StructField(SNAKE_TO_SERVER.get(f, f), T.DoubleType()) for f in fields]
    )
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("timestampFormat", _TIME_FORMAT).csv(path)
    return df.select(*tags, "time", *[F.col(f"`{SNAKE_TO_SERVER.get(f, f)}`").alias(f) for f in fields])
