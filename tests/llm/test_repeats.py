"""Maximal repeats of suffix trees against all runs of words."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sensorlake.llm import repeats


def runs_that_cannot_grow(pieces: list[list[int]], shortest: int) -> set:
    """Every run with its places, if it occurs twice and its neighbours differ on both sides."""
    places = defaultdict(list)
    for p, piece in enumerate(pieces):
        for i in range(len(piece)):
            for j in range(i + shortest, len(piece) + 1):
                places[tuple(piece[i:j])].append((p, i))
    found = set()
    for run, at in places.items():
        before = {pieces[p][i - 1] if i else (p, "start") for p, i in at}
        after = {pieces[p][i + len(run)] if i + len(run) < len(pieces[p]) else (p, "end") for p, i in at}
        if len(at) > 1 and len(before) > 1 and len(after) > 1:
            found.add((len(run), frozenset(at)))
    return found


@pytest.mark.parametrize("seed", range(30))
def test_maximal_repeats(seed):
    pick = random.Random(seed)
    pieces = [[pick.randrange(3) for _ in range(pick.randrange(1, 40))] for _ in range(pick.randrange(1, 8))]
    pieces += pieces[:seed % 3]
    shortest = pick.randrange(1, 6)
    begins = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    words = np.array([word for p, piece in enumerate(pieces) for word in (*piece, 3 + p)])
    found = set()
    for depth, places, sizes in repeats.maximal_repeats(words, max(map(len, pieces)), shortest):
        for node in np.split(places, np.cumsum(sizes)[:-1]):
            owners = np.searchsorted(begins, node, side="right") - 1
            found.add((depth, frozenset(zip(owners.tolist(), (node - begins[owners]).tolist()))))
    assert found == runs_that_cannot_grow(pieces, shortest)


def test_repeated_windows_of_pieces():
    pick = random.Random(1)
    word = lambda: b"w%d" % pick.randrange(10**6)
    passage = [word() for _ in range(50)]
    pieces = [[word() for _ in range(5)] + passage[:40], passage[3:], [word() for _ in range(45)], [b"a"] * 40, passage[10:44]]
    found = list(repeats.repeated_suffixes([b" ".join(piece) for piece in pieces]))
    assert found == [(0, 8, 10), (1, 0, 2), (3, 0, 5)]
