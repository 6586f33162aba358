"""Prefix trees against trees built from the whole rebuilt conversations."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from sensorlake.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, first string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rebuilt(data) -> dict[int, list[tuple[str, str]]]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in data:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, hashlib.sha256(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest(), role or "", text or ""))
    own = {conv: [t[3:] for t in sorted(rows)] for conv, rows in turns.items()}
    head = {conv: crc32(str(conv).encode()) % 4 for conv in own}
    return {conv: own.get(conv - conv % 20, [])[:head[conv]] + own[conv][head[conv]:] for conv in own}


def expected(data) -> Counter:
    whole = rebuilt(data)
    members = defaultdict(list)
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node)) for node, convs in members.items()}
    return Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def found(spark, data) -> Counter:
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    nodes = prefix_tree.prefix_nodes(spark.createDataFrame(data, SCHEMA).repartition(4), F.col("conv_id") - F.col("conv_id") % 20, shared, 3)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return Counter(map(tuple, nodes.select(*columns).collect()))


def made_up(seed: int, n: int, longest: int) -> list[tuple]:
    """Chat turns made up for the test, from few texts, so that conversations share beginnings."""
    pick = random.Random(seed)
    return [(conv, turn, pick.choice(["user", "assistant"][turn % 2:]), f"text {pick.randrange(1 + turn % 3)} of it", "own")
            for conv in pick.sample(range(3 * n), n) for turn in range(pick.randrange(1, longest))]


def test_nodes_equal_those_of_rebuilt_conversations(spark):
    data = made_up(1, 150, 7)
    data += [(7, None, "user", "no turn", None), (7, None, None, None, None), (None, 1, "user", "no conversation", None), (9000, 5, None, None, None), *data[:5]]
    data += [(9001, 3, "user", "tie a", None), (9001, 3, "user", "tie b", None), (2**40, 0, "user", "x " * 5000, None)]
    assert found(spark, data) == expected(data)


def test_long_conversations_and_many_ends_are_taken_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK", 4)
    data = made_up(2, 60, 5) + [(conv, turn, "user", f"{turn % 50}", None) for conv in (4, 1000) for turn in range(10, 400)]
    data += [(5000 + i, 0, "user", "the same", None) for i in range(50)]
    assert found(spark, data) == expected(data)


def test_no_conversations(spark):
    assert not found(spark, []) and not found(spark, [(None, 1, "user", "text", None)])
