"""Reading export folders and saved replies from files on disk.

The export jobs work on two tables: one row per file (path, folder, header,
modified_at) and one row per data line (path, line_no, line).  This module
builds both from a folder tree ``root/<vendor>/<file>`` with the text source,
so large files are split across tasks like any other input.

Line numbers are derived without reading a file in one task: every split of
the text source covers one contiguous byte range of one file, and rows of a
split carry increasing ids.  Counting rows per (file, split start), a running
sum over the splits of each file (a small table) gives each split's first line
number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import use_utc

VENDOR_FOLDERS = ("mcci", "purpleair", "awair")


def _relative_path(full_path):
    """Path below the root ('folder/file name'), decoded from the URI the reader reports."""
    decoded = F.url_decode(F.replace(full_path, F.lit("+"), F.lit("%2B")))
    tail = F.regexp_extract(decoded, r"([^/]+/[^/]+)$", 1)
    return tail


def read_export_lines(spark: SparkSession, root: str, folders: Sequence[str] = VENDOR_FOLDERS) -> DataFrame:
    """Every line of every file below ``root/<folder>``: path, folder, line_no (1 = header), line."""
    use_utc(spark)
    return numbered_lines(raw_lines(spark.read.text([f"{root.rstrip('/')}/{f}" for f in folders])))


def raw_lines(text: DataFrame) -> DataFrame:
    """Lines of the text source with the file and split they come from."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def numbered_lines(raw: DataFrame) -> DataFrame:
    """Path below the root, folder and line number for :func:`raw_lines` of whole files.

    Paths are decoded once per split, not for every line.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    path = _relative_path(F.col("_file"))
    offsets = splits.select(
        "_file",
        "_block",
        path.alias("path"),
        F.regexp_extract(path, r"^([^/]+)/", 1).alias("folder"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first_id")).alias("_shift"),
    )
    return raw.join(offsets, ["_file", "_block"]).select(
        "path", "modified_at", (F.col("_shift") + F.col("_id") + 1).cast("int").alias("line_no"), "line", "folder"
    )


def read_export_folders(
    spark: SparkSession, root: str, folders: Sequence[str] = VENDOR_FOLDERS
) -> tuple[DataFrame, DataFrame]:
    """The file table and the data-line table of the export folders below ``root``.

    Files without any line (empty files) do not appear, nor do hidden files
    (names starting with '.' or '_'), which Spark's file listing skips; neither
    kind can be an export.
    """
    return split_exports(read_export_lines(spark, root, folders))


def split_exports(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The file table and the data-line table of numbered lines."""
    files = numbered.where(F.col("line_no") == 1).select(
        "path", "folder", F.col("line").alias("header"), "modified_at"
    )
    lines = numbered.where(F.col("line_no") > 1).select("path", "line_no", "line")
    return files, lines


def read_reply_files(spark: SparkSession, folder: str) -> DataFrame:
    """Saved server replies, one row per file: path, requested_at (file time), body."""
    use_utc(spark)
    df = spark.read.text(folder, wholetext=True)
    return df.select(
        F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r"([^/]+)$", 1)
        .alias("path"),
        F.col("_metadata.file_modification_time").alias("requested_at"),
        F.col("value").alias("body"),
    )
