"""Time-bucketed aggregation and gap filling.

Buckets are epoch-aligned and labelled by their start.  Means skip nulls and
count every row, repeated ones included.  Aggregations run as hash aggregates
with map-side partial aggregation, so a device holding a large share of all
points costs no more than its pre-aggregated buckets in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import bucket_start, duration_micros

FILL_METHODS = ("none", "null", "constant", "previous", "linear")

#: Buckets of a gap that are written out, and of a group that are put in order, at a time.
BLOCK_BUCKETS = 1 << 14


def _agg_item(df: DataFrame, item) -> Column:
    """A select-list item: a bare field means its mean under its own name."""
    if isinstance(item, Column):
        return item
    text = item.strip()
    if text in df.columns:
        return F.avg(F.col(text)).alias(text)
    return F.expr(text)


def bucket_aggregate(
    df: DataFrame,
    items: Sequence,
    width: str | dt.timedelta | None,
    keys: Sequence[str] = ("device",),
    time_col: str = "time",
    count_col: str | None = None,
) -> DataFrame:
    """Aggregate per group keys and time bucket.

    ``items`` mixes bare field names (their mean, under their own name),
    Spark SQL aggregate expressions with aliases ('mean(pm_2_5) * 2.5 as x')
    and Columns.  ``width`` None groups by the keys only; empty ``keys``
    groups by time only.  ``count_col`` adds the row count of each group.
    """
    group = [F.col(k) for k in keys]
    if width is not None:
        group.append(bucket_start(F.col(time_col), width).alias(time_col))
    aggs = [_agg_item(df, item) for item in items]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*group).agg(*aggs)


def bucket_means(
    df: DataFrame,
    fields: Sequence[str],
    width: str | dt.timedelta,
    keys: Sequence[str] = ("device",),
    time_col: str = "time",
    count_col: str | None = None,
) -> DataFrame:
    """Mean of each field per group and bucket, under the field's own name."""
    return bucket_aggregate(df, list(fields), width, keys, time_col, count_col)


def drop_empty_buckets(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Leave out buckets whose fields are all null (the server's ``fill(none)``)."""
    return df.dropna(how="all", subset=list(fields))


def _micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        raise ValueError("range bounds must carry a time zone")
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def with_neighbours(rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column], at: str, block: Column) -> DataFrame:
    """Add, for each named value, the last one before and the first one after a row of its group, nulls skipped.

    Columns ``_before_<name>`` and ``_after_<name>``.  Rows are put in order of
    ``at`` within blocks of their group only.  What the other blocks hold next
    to a block comes from one row per block, and only groups of several blocks have those.
    """
    rows = rows.select("*", block.alias("_block"), *(value.alias(f"_value_{name}") for name, value in values.items()))
    within, across = Window.partitionBy(*keys, "_block").orderBy(at), Window.partitionBy(*keys).orderBy("_block")
    sides = {"before": (F.last, F.max_by, (Window.unboundedPreceding, -1)), "after": (F.first, F.min_by, (1, Window.unboundedFollowing))}

    def of_all(expression) -> list[Column]:
        return [expression(side, name).alias(f"_{side}_{name}") for side in sides for name in values]

    def next_to(window, column):
        return lambda side, name: sides[side][0](column(side, name), ignorenulls=True).over(window.rowsBetween(*sides[side][2]))

    edge = lambda side, name: sides[side][1](f"_value_{name}", F.when(F.col(f"_value_{name}").isNotNull(), F.col(at)))
    blocks = rows.groupBy(*keys, "_block").agg(*of_all(edge)).withColumn("_blocks", F.count("*").over(Window.partitionBy(*keys))).where("_blocks > 1")
    outside = blocks.select(*keys, "_block", F.struct(*of_all(next_to(across, lambda side, name: F.col(f"_{side}_{name}")))).alias("_outside"))
    placed = rows.select("*", *of_all(next_to(within, lambda side, name: F.col(f"_value_{name}"))))
    same = reduce(and_, (placed[k].eqNullSafe(outside[k]) for k in [*keys, "_block"]))
    joined = placed.join(outside, same, "left")
    found = of_all(lambda side, name: F.coalesce(placed[f"_{side}_{name}"], F.col(f"_outside._{side}_{name}")))
    return joined.select(*(placed[c] for c in rows.columns if c != "_block"), *found)


def fill_gaps(
    buckets: DataFrame,
    columns: Sequence[str],
    start: dt.datetime,
    end: dt.datetime,
    width: str | dt.timedelta,
    method: str,
    constant: float = 0.0,
    keys: Sequence[str] = ("device",),
    time_col: str = "time",
) -> DataFrame:
    """Every bucket of ``start <= time < end`` for each group, each column filled by itself.

    ``buckets`` holds at most one row per group and bucket of the range.  Empty values stay null
    (``null``), take ``constant``, carry the last value forward (``previous``) or lie on the line
    between their neighbours (``linear``, null at the edges).

    Only rows that exist are put in order, block by block.  Each then stands for the buckets up to the
    next row, which are written out in blocks too, so buckets may be as fine as one likes.
    """
    w = duration_micros(width)
    lo, hi = _micros(start), _micros(end)
    if hi <= lo:
        return buckets.select(*keys, time_col, *columns).where(F.lit(False))
    first, last = lo - lo % w, (hi - 1) - (hi - 1) % w
    at = F.unix_micros(F.col(time_col))
    values = {"row": F.struct(at.alias("at"))}
    values |= {c: F.when(F.col(c).isNotNull(), F.struct(at.alias("at"), F.col(c).alias("value"))) for c in columns}
    placed = with_neighbours(buckets, keys, values, time_col, F.floor(at / (w * BLOCK_BUCKETS)))
    rows = placed.select(
        *keys,
        at.alias("_at"),
        F.col("_before_row").isNull().alias("_first"),
        F.coalesce(F.col("_after_row.at"), F.lit(last + w)).alias("_next"),
        *(F.coalesce(f"_value_{c}", f"_before_{c}").alias(f"_left_{c}") for c in columns),
        *(F.col(f"_after_{c}").alias(f"_right_{c}") for c in columns),
    )
    # A group's first row also stands for the empty buckets before it.
    starts = F.when(F.col("_first") & (F.col("_at") > first), F.array(F.lit(first), F.col("_at"))).otherwise(F.array("_at"))
    spans = rows.withColumn("_from", F.explode(starts))
    spans = spans.withColumn("_to", F.when(F.col("_from") < F.col("_at"), F.col("_at")).otherwise(F.col("_next")) - w)
    blocks = spans.withColumn("_block", F.explode(F.sequence("_from", "_to", F.lit(w * BLOCK_BUCKETS))))
    block_end = F.least(F.col("_block") + w * (BLOCK_BUCKETS - 1), F.col("_to"))
    grid = blocks.withColumn("_micros", F.explode(F.sequence("_block", block_end, F.lit(w))))

    def value(c: str) -> Column:
        t, right = F.col("_micros"), F.col(f"_right_{c}")
        left = F.when(t >= F.col("_at"), F.col(f"_left_{c}"))
        own = F.when(left["at"] == t, left["value"])
        if method == "null":
            return own
        if method == "constant":
            return F.coalesce(own, F.lit(float(constant)))
        if method == "previous":
            return left["value"]
        step = (t - left["at"]).cast("double") / (right["at"] - left["at"]).cast("double")
        return F.coalesce(own, left["value"] + (right["value"] - left["value"]) * step)

    return grid.select(*keys, F.timestamp_micros("_micros").alias(time_col), *(value(c).alias(c) for c in columns))


def fill_buckets(
    points: DataFrame,
    field: str,
    start: dt.datetime,
    end: dt.datetime,
    width: str | dt.timedelta,
    method: str = "none",
    constant: float = 0.0,
    keys: Sequence[str] = ("device",),
    time_col: str = "time",
    value_col: str = "value",
) -> DataFrame:
    """Bucket means of one field over ``start <= time < end`` with a fill rule.

    ``none`` leaves out buckets without a value; for the other rules see :func:`fill_gaps`.
    Groups are those with a row in the range, and values from outside it are never used.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"unknown fill {method!r}; expected one of {', '.join(FILL_METHODS)}")
    t = F.col(time_col)
    in_range = points.where((t >= F.timestamp_micros(F.lit(_micros(start)))) & (t < F.timestamp_micros(F.lit(_micros(end)))))
    means = bucket_aggregate(in_range, [F.avg(field).alias(value_col)], width, keys, time_col)
    if method == "none":
        return means.where(F.col(value_col).isNotNull())
    return fill_gaps(means, [value_col], start, end, width, method, constant, keys, time_col)
