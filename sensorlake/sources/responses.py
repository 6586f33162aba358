"""Saved JSON replies of the time-series server.

A reply body is ``{"results": [{"series": [{"name", "tags", "columns",
"values"}]}]}``, possibly with a top-level or result-level ``error``.  Bodies
that are valid JSON are parsed with ``from_json`` against that schema; values are read as text so
numbers, strings and nulls all survive, and each series is read by its own
column list.  Only the first result of a reply is used, as the server sends
one result per statement and the extraction sends one statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import to_number
from sensorlake.functions.times import parse_instant
from sensorlake.schema import SERVER_FIELDS

REPLY_SCHEMA = (
    "error string, "
    "results array<struct<statement_id: bigint, error: string, "
    "series: array<struct<name: string, tags: map<string, string>, "
    "columns: array<string>, values: array<array<string>>>>>>"
)


#: What tells an error: the same reply without its points.
ERROR_SCHEMA = "error string, results array<struct<error: string>>"


def parse_replies(replies: DataFrame, body_col: str = "body", schema: str = REPLY_SCHEMA) -> DataFrame:
    """Add ``unreadable`` (not valid JSON) and ``reply`` (the parsed body, null if unreadable).

    ``from_json`` ignores text after the first value, so validity is judged
    apart, by counting: a valid body makes an array of one value when put into
    brackets, and of two together with a zero.  Counting keeps nothing of the
    body, so replies of any size and with repeated names pass.
    """
    body = F.col(body_col)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    with_zero = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    judged = replies.withColumn("unreadable", ~F.coalesce(alone & with_zero, F.lit(False)))
    return judged.withColumn("reply", F.when(~F.col("unreadable"), F.from_json(body, schema)))


def _error() -> Column:
    """Error text of a parsed reply: its own, else its first result's; null if it carries none."""
    return F.when(F.col("unreadable"), F.lit("unreadable")).otherwise(F.coalesce(F.col("reply.error"), _first_result()["error"]))


def _first_result() -> Column:
    return F.get(F.col("reply.results"), 0)


def reply_status(replies: DataFrame) -> DataFrame:
    """One row per reply: path, status ('error', 'empty' or 'ok'), error, n_series, n_points."""
    df = parse_replies(replies)
    first = _first_result()
    series = F.coalesce(first["series"], F.array())
    n_points = F.aggregate(
        series, F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(F.size(s["values"]), F.lit(0)).cast("bigint")
    )
    error = _error()
    status = (
        F.when(error.isNotNull(), F.lit("error"))
        .when(n_points == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "path",
        status.alias("status"),
        error.alias("error"),
        F.size(series).cast("bigint").alias("n_series"),
        n_points.alias("n_points"),
    )


def reply_errors(replies: DataFrame) -> DataFrame:
    """Replies carrying an error (or not readable), with the error text."""
    return parse_replies(replies, schema=ERROR_SCHEMA).select("path", _error().alias("error")).where(F.col("error").isNotNull())


def reply_points(replies: DataFrame, tag: str = "devID") -> DataFrame:
    """One row per value array of every series of usable replies.

    Columns: path, series_no and point_no (places in the reply), device (the
    series tag, null if absent), time (the 'time' element as an ISO-8601
    instant), columns, values.
    """
    df = parse_replies(replies)
    first = _first_result()
    usable = df.where(~F.col("unreadable") & F.col("reply.error").isNull() & first["error"].isNull())
    series = usable.select("path", F.posexplode(first["series"]).alias("series_no", "s"))
    points = series.select(
        "path",
        "series_no",
        F.col("s.tags")[tag].alias("device"),
        F.col("s.columns").alias("columns"),
        F.posexplode("s.values").alias("point_no", "values"),
    )
    time_pos = F.array_position(F.col("columns"), F.lit("time")).cast("int")
    return points.withColumn("time", parse_instant(F.get(F.col("values"), time_pos - 1)))


def flatten_replies(replies: DataFrame, tag: str = "devID", places: Sequence[str] = ()) -> DataFrame:
    """One row per returned point: path, ``places`` in the reply, device, time and the sixteen fields by name."""
    points = reply_points(replies, tag)
    fields = [
        to_number(F.get(F.col("values"), F.array_position(F.col("columns"), F.lit(server)).cast("int") - 1)).alias(snake)
        for snake, server in SERVER_FIELDS
    ]
    return points.select("path", *places, "device", "time", *fields)


def reply_fields(replies: DataFrame, tag: str = "devID") -> DataFrame:
    """One row per point and non-time field: path, device, time, field (as written), value."""
    points = reply_points(replies, tag)
    pairs = points.select(
        "path", "device", "time", F.explode(F.arrays_zip(F.col("columns"), F.col("values"))).alias("p")
    )
    return pairs.where(F.col("p.columns") != "time").select(
        "path", "device", "time", F.col("p.columns").alias("field"), to_number(F.col("p.values")).alias("value")
    )
