"""Helpers shared by the corpus operators: written intermediate tables and words."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import new_run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Places of documents that are broadcast at once, about 100 MB.
PLACES_AT_ONCE = 1 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    This cuts the lineage at files that outlive any executor, and gives Catalyst the table's
    true size, so that a join broadcasts it only below the session's threshold.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """The documents as a plain Parquet table, written out first if they are anything else."""
    plain = docs._jdf.queryExecution().analyzed().children().isEmpty()
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        plain = False
    return docs if plain else written(docs, "documents")


def numbered(docs: DataFrame, **columns: Column) -> DataFrame:
    """The columns of stored documents as struct ``doc``, their place as ``row``, and derived columns.

    A row's place is its file and its position there.  Unlike a running number it stays the same
    however often the table is read and on however many executors, so verdicts on rows can be
    worked out without the texts and applied in a second read.
    """
    place = docs.metadataColumn("_metadata")
    row = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    return docs.select(F.struct("*").alias("doc"), row.alias("row"), *(column.alias(name) for name, column in columns.items()))


def at_places(docs: DataFrame, places: DataFrame, how: str, name: str, limit: int = PLACES_AT_ONCE) -> DataFrame:
    """Stored documents at the given places (``left_semi``), or all others (``left_anti``).

    Only the places travel; texts stay where they are read.  More than ``limit`` places don't go
    into one broadcast.  The files are then dealt into portions, and each portion is joined with
    its own places and written before the next one starts.
    """
    places = written(places.select("row"), name)
    portions = max(1, -(-places.count() // limit))
    if portions == 1:
        return numbered(docs).join(F.broadcast(places), "row", how).select("doc.*")
    portion = F.pmod("row.file", F.lit(portions))
    sizes = dict(places.groupBy(portion).count().collect())
    path = new_run_dir(docs.sparkSession, f"{name}-applied")
    for i in range(portions):
        here = places.where(portion == i)
        # A single file may hold more places than a broadcast should; then Spark chooses the join.
        here = F.broadcast(here) if sizes.get(i, 0) <= 2 * limit else here
        numbered(docs).where(portion == i).join(here, "row", how).select("doc.*").write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def without_rows(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Stored documents except the given rows."""
    return at_places(docs, dropped, "left_anti", name)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
