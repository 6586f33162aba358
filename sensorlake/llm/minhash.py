"""Near-duplicate detection with fast similarity sketches.

A sketch has a fixed number of places.  In every round each shingle of a text is dropped into one
place by a hash of the round, and the least value of the first round that reaches a place stays.  A
second half of the rounds fills one place each from all shingles, so every place is filled, however
small the text, and a text with many shingles needs a single round.  Two sketches agree at a place
with a probability equal to the Jaccard similarity of the two shingle sets.

Places are read in bands.  Texts that agree in a whole band share a bucket, and every bucket is
searched on the full shingle sets: no link depends on an estimate.  Two texts at the limit of 85 %
miss each other in all bands once in a million pairs; more similar ones practically never.

Shingles stand as 64-bit hashes.  Equal sets are searched once, and so are buckets with the same
members.  A bucket with too many shingles for one task is cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.chunks import shingle_hashes
from sensorlake.llm.components import components
from sensorlake.llm.tables import numbered, stored, text_or_empty, without_rows, written

BANDS, BAND_PLACES = 24, 5
PLACES = BANDS * BAND_PLACES
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Shingles of a bucket's block that one task holds.
BLOCK_SHINGLES = 1 << 22


def shingle_set(text: bytes, shingle_words: int = 3) -> np.ndarray:
    """Ordered distinct hashes of a text's word shingles, ASCII letters lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    return np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, shingle_hashes(text, shingle_words, seed=0))]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Every 64-bit value scattered over all of them."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def sketch(shingles: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The similarity sketch of a set that is not empty.

    A value holds its round above its hash, so rounds may run several at a time: later ones
    never displace what an earlier one has put into a place.
    """
    filled = np.full(places, EMPTY)
    at_once = max(1, 6 * places // len(shingles))
    for first in range(0, 2 * places, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * places), dtype=np.uint64)[:, None]
        hashes = mixed(shingles ^ mixed(rounds + np.uint64(1)))
        place = np.where(rounds < places, hashes % np.uint64(places), rounds % np.uint64(places))
        np.minimum.at(filled, place.astype(np.int64).ravel(), (rounds << np.uint64(56) | hashes >> np.uint64(8)).ravel())
        if filled.max() != EMPTY:
            break
    return filled


def band_keys(filled: np.ndarray) -> np.ndarray:
    """One bucket number per band."""
    key = np.arange(BANDS, dtype=np.uint64)
    for place in filled.reshape(BANDS, BAND_PLACES).T:
        key = mixed(key ^ place) + place
    return key.view(np.int64)


def sketch_column(shingle_words: int) -> Column:
    """Per text: size and identity of its shingle set and the buckets it belongs to (none if empty)."""

    @F.arrow_udf("struct<n: long, id: binary, buckets: array<long>>")
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingle_set(text.as_buffer().to_pybytes(), shingle_words)
            buckets = band_keys(sketch(found)).tolist() if len(found) else []
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), buckets))
        n, ids, buckets = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n", "id", "buckets"])

    return of_texts(text_or_empty().cast("binary"))


def shingle_column(shingle_words: int) -> Column:
    @F.arrow_udf("binary")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text.as_buffer().to_pybytes(), shingle_words).tobytes() for text in texts], pa.binary())

    return of_texts(text_or_empty().cast("binary"))


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect, by position.

    A set is compared with all others at once.  This ends when the sets not yet compared are all
    connected, as no two groups can then have an unseen link between them.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    group, waiting, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while len(members := np.bincount(group[waiting])) and members.max() < waiting.sum():
        x = int(np.flatnonzero(waiting & (group != members.argmax()))[0])
        waiting[x] = False
        own = np.zeros(len(shingles), bool)
        own[number[starts[x]:starts[x] + sizes[x]]] = True
        common = np.add.reduceat(own[number], starts, dtype=np.int64)
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[x] - common)) & (group != group[x]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(x, int(y)) for y in near[first]]
        group[np.isin(group, joined)] = group[x]
    return links


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with an equal first column, by which the batches are ordered, as one table each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for start, end in zip(cuts, [*cuts[1:], len(keys)]):
            part = batch.slice(start, end - start)
            if held and held[0].column(0)[0] != part.column(0)[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def candidate_buckets(sets: DataFrame) -> DataFrame:
    """(bucket, blocks, id, row) of every bucket that two or more sets (id, n, buckets, row) share.

    Copies with few changes meet in many bands; of buckets with the same members one is kept.
    """
    entries = sets.select("id", "n", "row", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("n").alias("shingles"),
        F.bit_xor(F.xxhash64("id")).alias("sign"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("second_sign"),
    ).where("members > 1")
    blocks = F.ceil(F.first("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    kept = written(shared.groupBy("members", "sign", "second_sign").agg(F.min("bucket").alias("bucket"), blocks), "buckets")
    return written(entries.join(kept.select("bucket", "blocks"), "bucket").select("bucket", "blocks", "id", "row"), "bucket-members")


def similar_sets(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the ids of similar sets, enough to connect all that are linked."""
    texts = numbered(docs).join(members.select("id", "row").distinct(), "row")
    text = texts.select("id", F.col("doc.text").alias("text")).select("id", shingle_column(shingle_words).alias("shingles"))
    sets = written(text, "shingle-sets")
    own = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = members.select("bucket", "id", own.alias("own"), other.alias("other"))
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    cells = pairs.select(cell, "id").join(sets, "id").select("cell", "id", "shingles")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches):
            ids = cell.column(1).to_pylist()
            found = links_within([np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column(2)], percent)
            yield pa.RecordBatch.from_arrays([pa.array([ids[pair[k]] for pair in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a binary, b binary")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The id, place and set size of every document with the ``first`` one of its component."""
    table = numbered(docs, sketch=sketch_column(shingle_words)).select("doc.doc_id", "row", "sketch.*")
    table = written(table, "sketches")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    sets = table.where("n > 0").groupBy("id").agg(F.min(order).alias("first"), F.any_value("n").alias("n"), F.any_value("buckets").alias("buckets"))
    sets = written(sets.withColumn("row", F.col("first.row")), "distinct-sets")
    links = similar_sets(docs, candidate_buckets(sets), shingle_words, percent)
    linked = sets.select("id", "first").join(components(links), F.col("id") == F.col("node")).select("id", "root", "first")
    reached = linked.join(linked.groupBy("root").agg(F.min("first").alias("reached")), "root").select("id", "reached")
    firsts = sets.join(written(reached, "near-copies"), "id", "left").select("id", F.coalesce("reached", "first").alias("first"))
    found = table.select("doc_id", "row", "n", "id").join(firsts, "id", "left")
    return found.select("doc_id", "row", "n", F.coalesce("first", order).alias("first"))


def mark_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its number of distinct shingles and the least ``doc_id`` it is linked to.

    Documents link when their shingle sets have at least ``percent`` % of their union in common.
    ``stays`` is true for one row of each component.  Texts without words, null ones included, link
    with nothing.  Of rows that repeat an id one stays; null ids never name a component unless all
    its ids are null.  An empty table gives no rows.
    """
    return _grouped(stored(docs), shingle_words, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("stays"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each component, the one with the least ``doc_id``."""
    docs = stored(docs)
    return without_rows(docs, _grouped(docs, shingle_words, percent).where("row <> first.row"), "dropped-near-copies")
