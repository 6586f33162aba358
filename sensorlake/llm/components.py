"""Connected components of a link table, by alternating star operations on written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import written


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every node moves to its least neighbour.

    ``links`` holds each link once as (a, b) with a < b.  Minima are pre-aggregated and joined
    back, so a node with very many neighbours is never gathered in one place.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").where("m < v").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
    least = large.groupBy("b").agg(F.min("a").alias("m"))
    moved = large.join(least, "b").select(F.explode(F.array(F.struct(F.col("m").alias("a"), "b"), F.struct(F.col("m").alias("a"), F.col("a").alias("b")))).alias("link"))
    return moved.select("link.*").where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the least node that it is connected to."""
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    summary = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, summary(links)
    while before != after:
        links = written(_stars(links), "links")
        before, after = after, summary(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(links.select("a", "a").distinct())
