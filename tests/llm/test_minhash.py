"""Near copies by shingle sets against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np

from sensorlake.llm import chunks, minhash, simhash
from tests.llm.documents import frame, rows, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str, k: int) -> set:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
    return {tuple(found[i:i + k]) for i in range(len(found) - k + 1)} or ({tuple(found)} if found else set())


def expected(data, k: int, percent: int) -> Counter:
    """(doc_id, set size, least id of the component), by comparing all pairs."""
    sets = [shingles(text or "", k) for _, text, *_ in data]
    group = list(range(len(data)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, data):
        least[g] = min((i for i in (least.get(g), doc_id) if i is not None), default=None)
    return Counter((doc_id, len(s), least[g]) for g, s, (doc_id, *_) in zip(group, sets, data))


def near_copies(seed: int, n: int, changed: int) -> list[tuple]:
    """Copies of one text of 150 words, each with some words of its own."""
    pick, base = random.Random(seed), words(seed, 150)
    texts = []
    for i in range(n):
        text = list(base)
        for k in range(pick.randrange(changed)):
            text[pick.randrange(150)] = f"own{i}x{k}"
        texts.append(" ".join(text))
    return [(1000 * seed + i, text, "en", "s", 0) for i, text in enumerate(texts)]


def found(table) -> Counter:
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in table.collect())


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    data = rows() + near_copies(7, 60, 9) + near_copies(8, 40, 14)
    marked = minhash.mark_near_copies(frame(spark, data, extra=True), 3, 85)
    assert found(marked) == expected(data, 3, 85)
    stay = minhash.drop_near_copies(frame(spark, data, extra=True), 3, 85)
    assert stay.count() == marked.where("stays").count() and "fingerprint" in stay.columns
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1000)  # large buckets are cut into blocks
    assert found(minhash.mark_near_copies(frame(spark, data), 3, 85)) == expected(data, 3, 85)


def test_empty_and_wordless_tables(spark):
    assert minhash.mark_near_copies(frame(spark, [])).count() == 0
    data = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, " \n", "en", "s", 0), (None, None, None, None, None)]
    assert found(minhash.mark_near_copies(frame(spark, data))) == Counter([(1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 0, None)])


def test_places_agree_as_often_as_sets_are_similar():
    pick = np.random.default_rng(1)
    for common, own in ((1, 0), (3, 1), (40, 10), (3000, 500)):
        agree = []
        for _ in range(60):
            values = pick.integers(0, 2**63, common + 2 * own).astype(np.uint64)
            a, b = np.unique(values[:common + own]), np.unique(np.delete(values, slice(common, common + own)))
            agree.append(np.mean(minhash.sketch(a) == minhash.sketch(b)))
            assert minhash.sketch(a).max() != minhash.EMPTY
        assert abs(np.mean(agree) - common / (common + 2 * own)) < 0.08


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    text = " ".join(words(3, 5000)).encode()
    whole, fingerprint = minhash.shingle_set(text, 3), simhash.fingerprint(text)
    monkeypatch.setattr(chunks, "SLICE", 100)
    assert np.array_equal(minhash.shingle_set(text, 3), whole) and simhash.fingerprint(text) == fingerprint
    assert len(minhash.shingle_set(b" one  two ", 3)) == 1
