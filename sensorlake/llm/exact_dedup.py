"""Exact deduplication with counting quotient filters.

Every partition builds a counting quotient filter of its texts' 64-bit fingerprints.  Filters
with the same fingerprint prefix merge in one task each; the merged counts tell which
fingerprints occur more than once.  Only texts with such a fingerprint are compared, byte by
byte, by grouping on the text itself.  All other texts are known to be unique and stay where they
are read, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import quotient_filter
from sensorlake.llm.tables import at_places, numbered, stored, text_or_empty, without_rows, written

#: Fingerprints that a merged filter holds on average; the number of filters follows from it.
FILTER_SIZE = 1 << 16


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of column ``fingerprint`` that occur in two or more rows."""
    prefix_bits = max(0, (prints.count() // FILTER_SIZE).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = np.concatenate([np.empty(0, np.uint64), *(batch.column(0).to_numpy().view(np.uint64) for batch in batches)])
        if found := quotient_filter.build(prints, prefix_bits):
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int64()), pa.array([f for _, f in found], pa.binary())], ["prefix", "filter"])

    def merge(filters: pa.Table) -> pa.Table:
        values, counts = quotient_filter.merge(filters.column("filter").to_pylist())
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters = prints.select("fingerprint").mapInArrow(build, "prefix long, filter binary")
    return filters.groupBy("prefix").applyInArrow(merge, "fingerprint long")


def _judged(docs: DataFrame) -> DataFrame:
    """The id and place of every document with ``keep_id``, ``group_size`` and ``kept``."""
    table = numbered(docs, text_sha256=F.sha2(text_or_empty(), 256), fingerprint=F.xxhash64(text_or_empty()))
    table = written(table.select("doc.doc_id", "row", "text_sha256", "fingerprint"), "text-signatures")
    repeated = written(repeated_fingerprints(table), "repeated-fingerprints")
    suspects = written(table.join(repeated, "fingerprint"), "rows-with-repeated-fingerprints")
    bodies = at_places(docs, suspects, "left_semi", "suspected-copies").select(text_or_empty().alias("body"))
    # Grouped by the text alone, so that copies are counted where they are read and only then move.
    equal = bodies.groupBy("body").agg(F.count("*").alias("n")).where("n > 1")
    equal = written(equal.select(F.sha2("body", 256).alias("text_sha256")), "equal-texts")
    # Grouped before the join, so that a large group of copies is added up where its rows are.
    groups = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("size"))
    found = table.join(written(groups.join(equal, "text_sha256"), "copy-groups"), "text_sha256", "left")
    return found.select(
        "doc_id", "row", "text_sha256",
        F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("top.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    The document with the largest ``doc_id`` stays; among rows that repeat that id, exactly one
    does, and a null id counts as smallest.  A null text equals an empty one.
    """
    return _judged(stored(docs)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    docs = stored(docs)
    return without_rows(docs, _judged(docs).where("not kept"), "dropped-copies")
