"""Choosing stored rows by their places, in one step and in portions of files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import exact_dedup, tables
from tests.llm.documents import frame


def found(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [1 << 20, 5, 1])
def test_places_in_portions(spark, how, limit):
    docs = tables.stored(frame(spark, extra=True).repartition(6))
    chosen = F.xxhash64("text") % 3 == 0
    places = tables.numbered(docs, chosen=F.coalesce(chosen, F.lit(False))).where("chosen").select("row")
    assert places.count() > 5
    expected = docs.where(chosen if how == "left_semi" else ~chosen)
    result = tables.at_places(docs, places, how, "places", limit)
    assert found(result) == found(expected)
    assert result.columns == docs.columns


def test_no_places(spark):
    docs = tables.stored(frame(spark))
    none = tables.numbered(docs).where("false").select("row")
    assert found(tables.at_places(docs, none, "left_anti", "none")) == found(docs)
    assert tables.at_places(docs, none, "left_semi", "none").count() == 0


def test_a_portion_reads_its_own_files_only(spark):
    docs = tables.stored(frame(spark).repartition(6))
    files = len(docs.inputFiles())
    read = 0
    for i in range(3):
        portion = tables.numbered(docs).where(F.pmod("row.file", F.lit(3)) == i)
        portion.collect()
        scan = portion._jdf.queryExecution().executedPlan().collectLeaves().head()
        read += scan.metrics().apply("numFiles").value()
    assert read == files > 3


def test_texts_are_not_moved_to_drop_copies(spark):
    docs = tables.stored(frame(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = exact_dedup.drop_copies(docs)
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(found(kept.select(tables.text_or_empty())).values()) == 1
