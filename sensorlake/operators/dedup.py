"""Keeping one whole row per key.

The survivor is chosen with ``min_by`` inside an aggregation rather than a
``row_number`` window: the aggregation combines map-side, so a key with an
enormous number of copies never lands whole in one task, and the survivor is
deterministic (``dropDuplicates`` keeps an arbitrary one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row with the smallest ``order`` tuple.

    Values of other rows are never mixed in, even where the survivor has
    nulls.  Rows tied on the whole order tuple are interchangeable.  Column
    order is kept.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row"))
    return kept.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
