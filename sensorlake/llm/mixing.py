"""Mixing sources to target weights.

Every source gets a share of all words by weight, but at most ``most_repeats`` times its own
size; what exceeds that is shared out again by weight.  A source's documents fall into blocks at
random, its blocks are laid out in a permuted order, and the layout repeats as often as the
target needs.  The mix takes each source's layout up to its target.

The taken blocks are dealt to output shards by a splitting tree over one random order of all of
them: each node's first half goes left and the rest right, so the number of blocks of every source
in a half is a multivariate hypergeometric draw and the counts add up exactly.  Each shard then
takes as many of the source's next blocks as it was dealt, which makes the shards disjoint, and
shuffles locally.

Neither the sources nor their blocks are ever sorted in one task, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import WORD, text_or_empty, written

#: Blocks that a source is cut into at least.
BLOCKS = 256
#: A block is one task's work, so there are enough of them that none holds many more rows than this.
BLOCK_ROWS = 1 << 16
#: Sources or blocks that one task puts in order.
PART_ROWS = 1 << 16


def in_order(table: DataFrame, order: list[Column], *sums: str) -> DataFrame:
    """Add each row's ``place`` from 0 in a total order of named columns and the number of ``rows``.

    For every column in ``sums``, also add its sum over all rows before (``_before``) and over all
    rows (``_total``).  Tasks order a range of rows each and start from the sums of earlier ranges.
    """
    cut = table.repartitionByRange(table.count() // PART_ROWS + 1, *order).withColumn("range", F.spark_partition_id())
    cut = written(cut, "ordered-ranges")
    earlier, everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    own = cut.groupBy("range").agg(F.count("*").alias("n"), *(F.sum(name).alias(name) for name in sums))
    start = own.select(F.col("range"), *(column for name in ("n", *sums) for column in (
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_start"), F.sum(name).over(everything).alias(f"{name}_total"))))
    inside = Window.partitionBy("range").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(start, "range").select(
        *table.columns, (F.col("n_start") + F.row_number().over(inside) - 1).alias("place"), F.col("n_total").alias("rows"),
        *((F.col(f"{name}_start") + F.coalesce(F.sum(name).over(before), F.lit(0))).alias(f"{name}_before") for name in sums),
        *(f"{name}_total" for name in sums))


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn.  With sources ordered by
    how soon they reach their limit, a source is limited if its limit lies below the level that
    the others would share once all sources before it are.
    """
    table = in_order(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    table = table.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("limit"))
    soonest = [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()]
    table = in_order(table, soonest, "source_size", "weight", "limit")
    table = table.withColumn("level", F.expr("(source_size_total - limit_before) / (weight_total - weight_before)"))
    table = written(table.withColumn("limited", F.expr("limit < level * weight")), "source-levels")
    # The first source that is not limited shows the level that all unlimited ones share.
    shared = table.where("not limited").agg(F.min_by("level", "place").alias("level")).scalar()
    return table.select("source", "source_size", F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * shared).cast("double").alias("target"))


def deal(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add column ``shard``: the splitting tree over ``shards`` leaves, a power of two.

    ``blocks`` holds (source, draw, ...), where a source's blocks count their ``draw`` from 1.
    The binary digits of a shard are the turns from the root to its leaf.
    """
    at_random = in_order(blocks.select("source", "draw"), [F.xxhash64(F.lit(seed), "source", "draw"), F.col("source"), F.col("draw")])
    leaves = at_random.select("source", "draw", F.expr(f"cast(place * {shards} div rows as int)").alias("leaf"))
    # Exchange places within each source, so that its n-th block goes to the n-th of its places.
    places = leaves.select("source", "leaf", F.row_number().over(Window.partitionBy("source").orderBy("leaf", "draw")).alias("draw"))
    same = [F.col("b.source").eqNullSafe(F.col("p.source")), F.col("b.draw") == F.col("p.draw")]
    return blocks.alias("b").join(places.alias("p"), same).select("b.*", F.col("p.leaf").alias("shard"))


def draw(docs: DataFrame, carry: list[str], weights: list[int], most_repeats: int, shards: int, seed: int) -> DataFrame:
    """One row per document (struct ``doc``) with ``shards``: the shard of every time it is taken.

    Documents are taken whole; a source's words differ from its target by at most half of its
    document at the border.  Rows that repeat each other are drawn like different documents.  The
    result depends only on the rows and the seed.
    """
    body = text_or_empty()
    n_blocks = max(BLOCKS, docs.count() // BLOCK_ROWS)
    order = F.xxhash64(F.lit(seed), "doc_id", body)
    table = docs.select(F.struct(*(F.col(c) for c in carry)).alias("doc"), F.col("source").alias("source"),
                        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"), order.alias("order"))
    table = table.withColumn("block", F.pmod("order", F.lit(n_blocks)))
    blocks = written(table.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    laid_out = blocks.withColumn("start", F.sum("words").over(permuted) - F.col("words"))
    laid_out = laid_out.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    repeats = laid_out.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))).where("repeat * source_size + start <= target")
    repeats = repeats.withColumn("draw", F.row_number().over(Window.partitionBy("source").orderBy("repeat", "start", "block")))
    dealt = deal(written(repeats, "mix-draws"), shards, seed).groupBy("source", "block").agg(F.map_from_entries(F.collect_list(F.struct("repeat", "shard"))).alias("dealt"))
    same = [F.col("l.source").eqNullSafe(F.col("d.source")), F.col("l.block") == F.col("d.block")]
    plan = written(laid_out.alias("l").join(dealt.alias("d"), same, "left").select("l.*", "dealt"), "mix-plan")

    in_block = Window.partitionBy("source", "block").orderBy("order", "doc.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = table.withColumn("inner", F.sum("size").over(in_block) - F.col("size"))
    same = [F.col("t.source").eqNullSafe(F.col("p.source")), F.col("t.block") == F.col("p.block")]
    placed = placed.alias("t").join(plan.alias("p"), same).select("t.*", "start", "source_size", "target", "dealt")
    middle = F.col("start") + F.col("inner") + F.col("size") / 2
    taken = F.filter(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda r: r * F.col("source_size") + middle <= F.col("target"))
    return placed.select("doc", "size", "source_size", "target", "order", F.transform(taken, lambda r: F.col("dealt")[r]).alias("shards"))


def mix_plan(docs: DataFrame, weights: list[int], most_repeats: int = 3, shards: int = 64, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, its source's size and target, words ``taken``, ``shards``."""
    drawn = draw(docs, ["doc_id"], weights, most_repeats, shards, seed)
    return drawn.select("doc.doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).cast("long").alias("taken"), "shards")


def mix(docs: DataFrame, weights: list[int], most_repeats: int = 3, shards: int = 64, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, shard by shard in random order."""
    drawn = draw(docs, docs.columns, weights, most_repeats, shards, seed)
    rows = drawn.select("doc", F.posexplode("shards").alias("time", "shard"), "order").withColumn("order", F.xxhash64("order", "time"))
    part = F.pmod("order", F.lit(64))  # a shard's rows are many tasks' work
    return rows.repartition("shard", part).sortWithinPartitions("shard", "order").select("doc.*")
