"""Removing passages that repeat anywhere in a corpus, with suffix trees over groups of equal prefix.

Every run of ``WINDOW`` words starts a suffix.  Two equal runs are two leaves below one node of
the corpus's suffix tree, at a depth of ``WINDOW`` words or more.  The tree is built in parts:

1. Each window picks the least hash among its ``PREFIX``-word runs.  The choice depends on the
   window's words alone, so equal windows pick equal prefixes, and neighbouring windows mostly
   share theirs.  Prefixes that occur once in the corpus cannot lead to a repeat.
2. Suffixes around the other prefixes are sent to the group of their prefix, as short pieces of
   text that hold several suffixes each.  Groups fit into a task's memory.  Each becomes a suffix
   tree, held as sorted suffixes and the depths at which neighbours part.  Its deep inner nodes
   whose leaves follow different words are the maximal repeats, and these are taken out.
3. A prefix with more than ``group_limit`` places would make too large a group.  It is extended to
   the whole window, where a group is a single deep node: it is counted and never gathered.

A repeat that is longer than a piece is found in parts, which overlap.  Only texts with a repeated
prefix are read again to take out the repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import numbered, stored, text_or_empty, written

#: Words of a repeat, and of the prefixes that group its suffixes.
WINDOW, PREFIX = 35, 11
#: Prefix starts within a window.
CHOICES = WINDOW - PREFIX + 1
#: Bytes of pieces in one suffix tree; whole groups are added until it is reached.
TREE_BYTES = 1 << 23


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _spread(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``width`` values, from runs of half the width."""
    done, runs = 1, {1: values}
    while 2 * done <= width:
        runs[2 * done] = join(runs[done][:-done], runs[done][done:])
        done *= 2
    return join(runs[done][:len(values) - width + 1], runs[done][width - done:]) if done < width else runs[done]


def suffix_groups(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First window and prefix hash of each series of windows that share a prefix place."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _spread(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), PREFIX, _mix)
    least = _spread(np.arange(len(hashes)), CHOICES, lambda a, b: np.where(hashes[a] <= hashes[b], a, b))
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return first, hashes[least[first]].view(np.int64)


def _scan(docs: DataFrame) -> DataFrame:
    """(id, row, doc_id, n_words, all_sha256, prefixes) of every document."""

    @F.arrow_udf("struct<n_words:long,all_sha256:string,prefixes:array<long>>")
    def scan(texts: pa.Array) -> pa.Array:
        counts, digests, prefixes = [], [], []
        for text in texts.to_pylist():
            words = text.split()
            counts.append(len(words))
            digests.append(sha256(b" ".join(words)).hexdigest())
            prefixes.append(suffix_groups(words)[1])
        ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.string()), lists], ["n_words", "all_sha256", "prefixes"])

    table = numbered(docs, id=F.monotonically_increasing_id(), found=scan(text_or_empty().cast("binary")))
    return written(table.select("id", "row", "doc.doc_id", "found.*"), "text-prefixes")


def _candidates(docs: DataFrame, scanned: DataFrame, group_limit: int) -> DataFrame:
    """(id, body, prefixes, frequent) of documents with prefixes that occur more than once."""
    places = scanned.select("id", F.explode("prefixes").alias("prefix"))
    repeated = written(places.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1"), "repeated-prefixes")
    few, many = (F.when(condition, F.col("prefix")) for condition in (F.col("n") <= group_limit, F.col("n") > group_limit))
    found = places.join(repeated, "prefix").groupBy("id").agg(F.collect_set(few).alias("prefixes"), F.collect_set(many).alias("frequent"))
    found = written(scanned.select("id", "row").join(found, "id"), "prefixes-to-follow")
    texts = numbered(docs, body=text_or_empty().cast("binary")).select("row", "body")
    return written(texts.join(found, "row").drop("row"), "texts-to-compare")


def _wanted(batch: dict, column: str) -> Iterator[tuple[int, list[bytes], int, int, int]]:
    """(id, words, prefix, first window, end) of each series of windows with a listed prefix."""
    for number, body, prefixes in zip(batch["id"], batch["body"], batch[column]):
        words = body.split()
        first, found = suffix_groups(words)
        ends = np.append(first[1:], len(words) - WINDOW + 1)
        for i in np.flatnonzero(np.isin(found, prefixes)).tolist():
            yield number, words, int(found[i]), int(first[i]), int(ends[i])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
            pieces = [(prefix, number, start, b" ".join(words[start:end + WINDOW - 1])) for number, words, prefix, start, end in _wanted(rows.to_pydict(), "prefixes")]
            columns = list(zip(*pieces)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["prefix", "id", "start", "piece"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 64) for i in range(0, len(batch), 64)):
            found = [(number, at, xxhash.xxh3_128_digest(b" ".join(words[at:at + WINDOW])))
                     for number, words, _, start, end in _wanted(rows.to_pydict(), "frequent") for at in range(start, end)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["id", "first", "window"])


def maximal_repeats(words: np.ndarray, longest: int, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of ``shortest`` words or more that occur twice and that no word before or after extends.

    ``words`` holds numbers for the words of several pieces of at most ``longest`` words, each
    followed by a number of its own.  Yields, for every depth of the suffix tree with such runs:
    the depth in words, the places where the runs start, run by run, and each run's number of places.
    """
    ranks, width = {1: words}, 1
    while width <= longest:  # runs of twice the width, ranked as pairs
        rank = ranks[width]
        following = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        width *= 2
        ranks[width] = np.unique(rank * (int(rank.max()) + len(rank) + 1) + following, return_inverse=True)[1]
    leaves = np.argsort(ranks.pop(width))
    depths = np.zeros(len(leaves), np.int64)  # the last stays 0 and ends every node
    for width in sorted(ranks, reverse=True):
        depths[:-1] += width * (ranks[width][leaves[:-1] + depths[:-1]] == ranks[width][leaves[1:] + depths[:-1]])
    before = np.append(np.append(-1, words)[leaves], -1)
    for depth in np.unique(depths[depths >= shortest]).tolist():
        inside = np.diff(np.append(False, depths >= depth).astype(np.int8))
        first, last = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
        within = np.column_stack([first, last]).ravel()
        below = np.column_stack([first, last + 1]).ravel()
        parts_here = np.minimum.reduceat(depths, within)[::2] == depth
        differ = np.minimum.reduceat(before, below)[::2] != np.maximum.reduceat(before, below)[::2]
        first, last = first[parts_here & differ], last[parts_here & differ]
        sizes = last - first + 1
        if len(sizes):
            yield depth, leaves[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)], sizes


def repeated_suffixes(pieces: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(piece, first, last) of every series of window starts inside maximal repeats.

    ``pieces`` holds words joined by blanks.
    """
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    split = [piece.split(b" ") for piece in pieces]
    lengths = np.fromiter(map(len, split), np.int64, len(split)) + 1
    ended = chain.from_iterable(chain(words, (end,)) for end, words in enumerate(split))
    codes = np.fromiter(map(numbers.__getitem__, ended), np.int64, lengths.sum())
    steps = np.zeros(len(codes) + 1, np.int64)
    for depth, places, _ in maximal_repeats(codes, int(lengths.max()) - 1, WINDOW):
        steps += np.bincount(places, minlength=len(steps)) - np.bincount(places + depth - WINDOW + 1, minlength=len(steps))
    inside = np.diff(np.append(0, np.cumsum(steps) > 0).astype(np.int8))
    firsts, lasts = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1) - 1
    begins = np.cumsum(lengths) - lengths
    owners = np.searchsorted(begins, firsts, side="right") - 1
    yield from zip(owners.tolist(), (firsts - begins[owners]).tolist(), (lasts - begins[owners]).tolist())


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within pieces ordered by prefix: (id, first, last) window starts."""

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        found = [(rows[i][1], rows[i][2] + a, rows[i][2] + b) for i, a, b in repeated_suffixes([row[3] for row in rows])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "first", "last"])

    rows, size = [], 0
    for row in chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches):
        if size >= TREE_BYTES and row[0] != rows[-1][0]:
            yield repeats(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row[3])
    if rows:
        yield repeats(rows)


def repeats(texts: DataFrame) -> DataFrame:
    """(id, first, last): window starts in each candidate text whose words also start elsewhere."""
    pieces = texts.where(F.size("prefixes") > 0).select("id", "body", "prefixes").mapInArrow(_pieces, "prefix long, id long, start long, piece binary")
    rare = pieces.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_trees, "id long, first long, last long")
    windows = texts.where(F.size("frequent") > 0).select("id", "body", "frequent").mapInArrow(_windows, "id long, first long, window binary")
    shared = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return rare.union(windows.join(shared, "window").select("id", "first", F.col("first").alias("last")))


def _keep(words: list[bytes], firsts: list[int], lasts: list[int]) -> list[bytes]:
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, firsts, 1)
    np.add.at(steps, np.array(lasts) + WINDOW, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def kept_words(body: str, spans: str) -> Column:
    """Struct (n_kept, text): the words of a text outside its repeats, joined by one blank."""

    @F.arrow_udf("struct<n_kept:long,text:binary>")
    def keep(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        kept = [_keep(text.split(), [s["first"] for s in own], [s["last"] for s in own]) for text, own in zip(texts.to_pylist(), repeated.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(map(len, kept), pa.int64()), pa.array(map(b" ".join, kept), pa.binary())], ["n_kept", "text"])

    return keep(F.col(body), F.col(spans))


def remove_repeats(docs: DataFrame, group_limit: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    Words are runs of characters other than ASCII white space, unchanged.  Every word inside a
    window that also starts anywhere else, in the same document or another, is removed.  A null
    text has no words; documents below the window's length lose nothing.
    """
    docs = stored(docs)
    scanned = _scan(docs)
    texts = _candidates(docs, scanned, group_limit)
    spans = repeats(texts).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cleaned = texts.select("id", "body").join(spans, "id").select("id", kept_words("body", "spans").alias("kept"))
    cleaned = cleaned.select("id", "kept.n_kept", F.sha2("kept.text", 256).alias("sha256"))
    return scanned.drop("prefixes").join(cleaned, "id", "left").select(
        "doc_id", "n_words", (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"), F.coalesce("sha256", "all_sha256").alias("kept_sha256"))
