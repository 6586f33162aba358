"""The tree of shared beginnings of conversations that continue one another.

A conversation may continue another one: it then starts with that one's first turns and goes on with
its own later ones.  Such conversations are never put together.  A sequence of turns has a
fingerprint, the value of a polynomial over its turns' digests, and the fingerprint of two sequences
in a row follows from those of both and the second one's length.  So every beginning of a rebuilt
conversation gets its fingerprint from stored ones: head times rest, the rest being what a beginning
of the own turns leaves after its first turns are divided out.

Beginnings with equal fingerprints whose last turns have the same SHA-256 digest are one node.  By the
formula their earlier turns then have equal fingerprints too.  A node is named by its depth and its
least member, and sums over subtrees are sums along the members' paths, so no step goes level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sensorlake.llm.tables import WORD, written

#: Fingerprints are numbers below this prime; the second number is where the polynomials are taken.
PRIME = (1 << 127) - 1
POINT = 0x3243F6A8885A308D313198A2E0370734
NOTHING = bytes(16)
#: Turns of a conversation that one task puts in order, and conversation ids that are joined at a time.
BLOCK = 1024


@lru_cache(1 << 16)
def power(n: int) -> int:
    return pow(POINT, n, PRIME)


def number(value: bytes) -> int:
    return int.from_bytes(value, "big")


def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows (key, n, product, ...) in order of the key the total length and the products
    before and after each row, within its key and task."""
    key, length, product = None, 0, 0
    for batch in batches:
        lengths, before, after = [], [], []
        for own_key, n, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if own_key != key:
                key, length, product = own_key, 0, 0
            before.append(product.to_bytes(16, "big"))
            product = (product * power(n) + number(own)) % PRIME
            length += n
            lengths.append(length)
            after.append(product.to_bytes(16, "big"))
        added = [pa.array(lengths, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "length", "before", "after"])


@F.arrow_udf(BinaryType())
def with_head(product: pa.Array, length: pa.Array, old_head: pa.Array, new_head: pa.Array) -> pa.Array:
    """Fingerprints after exchanging what stands before the last ``length`` turns."""
    changed = []
    for whole, n, old, new in zip(product.to_pylist(), length.to_pylist(), old_head.to_pylist(), new_head.to_pylist()):
        changed.append(whole if old == new else ((number(whole) + (number(new) - number(old)) * power(n)) % PRIME).to_bytes(16, "big"))
    return pa.array(changed, pa.binary())


def turn_positions(turns: DataFrame) -> DataFrame:
    """(conv_id, position, product, digest, words): every turn's place and the fingerprint up to it.

    Turns are dealt to tasks by conversation and turn, so a very long conversation spans several;
    the products of its parts are then combined like those of turns.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", digest, F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["conv_id", "turn", "digest"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.lit(1).cast("long").alias("n"), F.substring("digest", 2, 15).alias("product"), "digest", "words",
        F.spark_partition_id().alias("part"))
    schema = "conv_id long, n long, product binary, {}length long, before binary, after binary"
    placed = written(ordered.mapInArrow(running, schema.format("digest binary, words long, part int, ")), "turns")
    parts = placed.groupBy("conv_id", "part").agg(F.max("length").alias("n"), F.max_by("after", "length").alias("product"))
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "n", "product", "part")
    later = parts.mapInArrow(running, schema.format("part int, ")).where("length > n")
    later = later.select("conv_id", "part", (F.col("length") - F.col("n")).alias("earlier"), F.col("before").alias("head"))
    nothing = F.lit(NOTHING)
    joined = placed.select("conv_id", "part", "length", "after", "digest", "words").join(written(later, "later-parts"), ["conv_id", "part"], "left")
    product = with_head("after", "length", nothing, F.coalesce("head", nothing)).alias("product")
    return joined.select("conv_id", (F.col("length") + F.coalesce("earlier", F.lit(0))).alias("position"), product, "digest", "words")


def beginnings(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, without the empty one.

    Columns: conv_id, depth, product, digest and words of the last turn, and ``turns``, the length
    of the rebuilt conversation.
    """
    placed = written(turn_positions(turns), "turn-positions")
    head = F.array_sort(F.collect_list(F.struct("position", "product", "digest", "words")))
    heads = placed.where(F.col("position") <= most_shared).groupBy(F.col("conv_id").alias("base")).agg(head.alias("head"))
    cut = F.max(F.when(F.col("position") == shared, F.col("product"))).alias("cut")
    own = placed.groupBy("conv_id").agg(F.max("position").alias("own_turns"), cut)
    own = own.select("*", base.alias("base"), shared.cast("int").alias("shared")).join(heads, "base", "left")
    head = F.slice(F.coalesce("head", F.array()), F.lit(1), F.col("shared")).alias("head")
    own = own.select("conv_id", "own_turns", "shared", "cut", head)
    n_head = F.size("head")
    own = written(own.withColumn("turns", n_head + F.greatest(F.col("own_turns") - F.col("shared"), F.lit(0))), "conversations")
    first = own.select("conv_id", "turns", F.explode("head").alias("t")).select(
        "conv_id", F.col("t.position").alias("depth"), "t.product", "t.digest", "t.words", "turns")
    nothing = F.lit(NOTHING)
    rest = placed.join(own.where(F.col("own_turns") > F.col("shared")), "conv_id").where(F.col("position") > F.col("shared"))
    after = F.col("position") - F.col("shared")
    new_head = F.coalesce(F.get("head", n_head - 1)["product"], nothing)
    product = with_head("product", after, F.coalesce("cut", nothing), new_head).alias("product")
    rest = rest.select("conv_id", (after + n_head).alias("depth"), product, "digest", "words", "turns")
    empty = own.select("conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("product"), nothing.alias("digest"), F.lit(0).cast("long").alias("words"), "turns")
    return first.union(rest).union(empty)


def joined_hashes(ends: DataFrame) -> DataFrame:
    """(first, depth, ends_sha256): hash of each node's ``conv_id`` values, ascending and joined by commas.

    Ids are first joined in blocks.  The blocks then pass the hash one after the other, so a node where
    very many conversations end is never held as a whole.
    """
    block = F.floor(F.col("conv_id") / BLOCK).alias("block")
    blocks = ends.groupBy("first", "depth", block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256(ids.encode())
            yield as_batch(done)
        yield as_batch([(*node, digest.hexdigest())] if node else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"first": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    ordered = blocks.repartition("first", "depth").sortWithinPartitions("first", "depth", "block")
    return ordered.select("first", "depth", "ids").mapInArrow(hashed, "first long, depth long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each conversation starts with the first
    ``shared`` turns (``most_shared`` at most) of conversation ``base``, both given as columns over
    ``conv_id``, and goes on with its own turns after its first ``shared``.

    Turns are in order of ``turn``, null first, and equal ones in order of their digests; repeated rows
    are turns of their own.  A null role or text is empty, rows without ``conv_id`` are left out, and an
    empty table gives no rows.
    """
    members = written(beginnings(turns, base, shared, most_shared), "beginnings")
    key = ["depth", "product", "digest"]
    nodes = members.groupBy(*key).agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max("turns").alias("longest"))
    paths = members.join(written(nodes, "nodes"), key).select("conv_id", "depth", "first", "n_convs", "turns", (F.col("depth") / BLOCK).cast("long").alias("block"), *own_weights())
    paths = written(paths, "paths")

    # Along a path the least member never falls.  Only paths over a block long need their blocks' neighbours.
    blocks = paths.where(F.col("turns") >= BLOCK).groupBy("conv_id", "block").agg(
        F.min("first").alias("low"), F.max("first").alias("high"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saving"))
    in_order = Window.partitionBy("conv_id").orderBy("block")
    deeper = in_order.rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select(
        "conv_id", "block", F.lag("high").over(in_order).alias("above"), F.lead("low").over(in_order).alias("below"),
        F.sum("leaves").over(deeper).alias("later_leaves"), F.sum("saving").over(deeper).alias("later_saving"))
    path = Window.partitionBy("conv_id", "block").orderBy("depth")
    down = path.rowsBetween(0, Window.unboundedFollowing)
    summed = paths.select(
        "*", F.lag("first").over(path).alias("up"), F.lead("first").over(path).alias("next"),
        F.sum("leaf").over(down).alias("own_leaves"), F.sum("saved").over(down).alias("own_saving"))
    summed = summed.join(written(blocks, "path-blocks"), ["conv_id", "block"], "left")
    zero = F.lit(0).cast("long")
    is_first = F.col("conv_id") == F.col("first")
    tree = summed.groupBy("first", "depth").agg(
        F.max(F.when(is_first, F.coalesce("up", "above"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count(F.when(F.coalesce("next", "below") == F.col("conv_id"), 1)).alias("n_children"),
        F.sum(F.col("own_leaves") + F.coalesce("later_leaves", zero)).alias("n_leaves"),
        F.sum(F.col("own_saving") + F.coalesce("later_saving", zero)).alias("saved_tokens"))
    ends = joined_hashes(paths.where(F.col("depth") == F.col("turns")).select("first", "depth", "conv_id"))
    found = tree.join(ends, ["first", "depth"], "left").withColumnRenamed("first", "conv_id")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))


def own_weights() -> tuple[Column, Column]:
    """What a node adds to its subtree's sums, on the path of its least member and zero on the others."""
    own = F.col("conv_id") == F.col("first")
    leaf = F.when(own & (F.col("longest") == F.col("depth")), 1).otherwise(0).cast("long")
    saved = F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).cast("long")
    return leaf.alias("leaf"), saved.alias("saved")
