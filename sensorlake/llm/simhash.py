"""Near-duplicate detection with SimHash fingerprints and deletion variants.

Fingerprints have 64 bits and link when at most ``max_distance`` = 3 bits differ.  Cut into two
halves, one half then differs in one bit at most.  Each half is indexed under its 32 variants
with one bit left out; two halves that differ in at most one bit have a variant in common.
Fingerprints that meet under an equal variant are compared in full.

Equal fingerprints are indexed once.  Of each bucket only a spanning forest of its links is
returned, so the output grows with the number of fingerprints and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.chunks import shingle_hashes
from sensorlake.llm.components import components
from sensorlake.llm.tables import numbered, stored, text_or_empty, without_rows, written

HASH_SEED = 42
#: Buckets above this size are linked through shared neighbour values instead of pair by pair.
PAIRWISE_LIMIT = 1024
#: Neighbour values looked at in one go.
NEIGHBOURS_AT_ONCE = 1 << 23


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, ASCII letters lower-cased; 0 if it has no words."""
    n, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text, shingle_words, HASH_SEED):
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_buffer().to_pybytes(), shingle_words) for text in texts], pa.int64())

    return of_texts(text_or_empty().cast("binary"))


def forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that join two groups not joined by earlier pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in pairs:
        if (ra := root(a)) != (rb := root(b)):
            parent[rb] = ra
            kept.append((a, b))
    return kept


def close_pairs(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Every pair of values within the distance."""
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= max_distance)
        yield from zip(repeat(int(values[i])), values[i + 1:][near].tolist())


def close_through_neighbours(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs within 3 bits that connect all values within 3 bits, in time linear in their number.

    Two values within 3 bits have a neighbour value that is at most 1 bit from one and at most
    2 bits from the other.  All values around such a neighbour link to one that is 1 bit away.
    """
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << b for b in range(64) if varying >> b & 1]
    near = np.array([0, *bits], np.uint64)
    flips = np.concatenate([near, np.array([a | b for a, b in combinations(bits, 2)], np.uint64)])
    parts = len(values) * len(flips) // NEIGHBOURS_AT_ONCE + 1
    for part in range(parts):
        keys, owners, far = [], [], []
        for k, flip in enumerate(flips):
            key = values ^ flip
            here = np.flatnonzero((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part)
            keys.append(key[here])
            owners.append(values[here])
            far.append(np.full(len(here), k >= len(near)))
        key, owner, far = np.concatenate(keys), np.concatenate(owners), np.concatenate(far)
        order = np.lexsort((far, key))
        key, owner, far = key[order], owner[order], far[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        centre = np.repeat(first, np.diff(np.append(first, len(key))))
        use = ~far[centre] & (owner != owner[centre])
        yield from zip(owner[centre][use].tolist(), owner[use].tolist())


def bucket_links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links between values under equal keys; both arrays are ordered by key."""
    links: list[tuple[int, int]] = []
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(cuts, len(keys)))
    pairs = cuts[sizes == 2]
    near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_distance]
    links += zip(values[near].tolist(), values[near + 1].tolist())
    for at, n in zip(cuts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        bucket = values[at:at + n]
        links += forest(close_through_neighbours(bucket) if n > PAIRWISE_LIMIT and max_distance == 3 else close_pairs(bucket, max_distance))
    return links


def linked_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the distance, up to 3 bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one free bit each find distances up to 3 bits")
    half = lambda shift: F.shiftrightunsigned(F.col("fingerprint"), shift).bitwiseAND(F.lit(0xFFFFFFFF))
    variants = F.array(*(
        half(shift).bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << b))).bitwiseOR(F.lit((shift + b) << 32))
        for shift in (0, 32) for b in range(32)))
    index = prints.select("fingerprint").distinct().select(F.explode(variants).alias("variant"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy())
            values = np.append(values, batch.column(1).to_numpy().view(np.uint64))
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
                yield as_batch(bucket_links(keys[:whole], values[:whole], max_distance) if whole else [])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield as_batch(bucket_links(keys, values, max_distance))

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return index.repartition("variant").sortWithinPartitions("variant").mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The id, place and fingerprint of every document with the ``first`` one of its component."""
    table = numbered(docs, fingerprint=fingerprint_column(shingle_words)).select("doc.doc_id", "row", "fingerprint")
    table = written(table, "text-fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    prints = written(table.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    roots = components(linked_fingerprints(prints, max_distance))
    linked = prints.join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "root", "first")
    firsts = linked.groupBy("root").agg(F.min("first").alias("reached"))
    reached = written(linked.join(firsts, "root").select("fingerprint", "reached"), "near-copies")
    firsts = prints.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("reached", "first").alias("first"))
    return table.join(firsts, "fingerprint")


def mark_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its ``fingerprint`` and the least ``doc_id`` it is linked to.

    Texts without words have fingerprint 0 and link like any other; a null text counts as
    empty.  Null ids never name a component unless all its ids are null.
    """
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return _grouped(stored(docs), shingle_words, max_distance).select("doc_id", fingerprint, F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents with one left of each component, the one with the least ``doc_id``."""
    docs = stored(docs)
    grouped = _grouped(docs, shingle_words, max_distance)
    return without_rows(docs, grouped.where("row <> first.row"), "dropped-near-copies")
