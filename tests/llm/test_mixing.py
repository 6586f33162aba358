"""Targets and shards of a source mix against plain versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import mixing


def shared_out(sizes: dict, weights: list[int], most_repeats: int) -> dict:
    """Share all words by weight; what exceeds a source's limit goes to the others, again by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        free = [name for name in names if name not in full]
        targets = full | {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        above = {name: most_repeats * sizes[name] for name in free if targets[name] > most_repeats * sizes[name]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("part_rows", [7, 1 << 16])
def test_targets(spark, monkeypatch, part_rows):
    monkeypatch.setattr(mixing, "PART_ROWS", part_rows)
    pick = random.Random(part_rows)
    sizes = {f"s{i}": int(10 ** pick.uniform(0, 6)) for i in range(40)} | {None: 900, "": 0, "é": 50, "Z": 50}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1, 2, 3], 3)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(shared_out(sizes, [1, 2, 3], 3))


def test_places_do_not_depend_on_the_ranges(spark, monkeypatch):
    table = spark.range(500).selectExpr("id % 50 as a", "id", "id * id as size").repartition(4)
    monkeypatch.setattr(mixing, "PART_ROWS", 30)
    found = mixing.in_order(table, [F.col("a").desc(), F.col("id")], "size").collect()
    before = 0
    for place, row in enumerate(sorted(found, key=lambda r: (-r.a, r.id))):
        assert (row.place, row.rows, row.size_before, row.size_total) == (place, 500, before, sum(i * i for i in range(500)))
        before += row["size"]


def test_every_node_of_the_splitting_tree_is_halved(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 100)
    blocks = spark.range(1000).selectExpr("if(id < 600, null, cast(id % 3 as string)) as source", "id")
    blocks = blocks.selectExpr("source", "cast(row_number() over (partition by source order by id) as int) as draw")
    dealt = mixing.deal(blocks, 8, 1).collect()
    assert Counter((r.source, r.draw) for r in dealt) == Counter((r.source, r.draw) for r in blocks.collect())
    for level in (1, 2, 3):
        nodes = Counter(r.shard >> (3 - level) for r in dealt)
        assert len(nodes) == 2**level and max(nodes.values()) - min(nodes.values()) <= 1
    hot = Counter(r.shard for r in dealt if r.source is None)
    assert 50 < min(hot.values()) < max(hot.values()) < 100  # drawn at random: 75 on average, deviation 5
