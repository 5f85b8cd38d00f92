import random
import re

import numpy as np
import pytest

from spikewatch.llm import near_dedup as N
from spikewatch.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(6)
    vocabulary = [f"Word{i}É" for i in range(400)]
    rows = []
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 300))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 7)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rows += ["", None, " \n", "one", "ONE", "one two three", "one two three four five", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("block", [N.BLOCK, 8])
def test_groups_equal_brute_force(docs_of, near_copies, block):
    out = N.near_duplicates(docs_of(near_copies).repartition(3), block).collect()
    assert {tuple(r)[:3] for r in out} == brute(near_copies)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_groups_at_eighty_percent(docs_of, near_copies):
    out = N.near_duplicates(docs_of(near_copies), percent=80).collect()
    assert {tuple(r)[:3] for r in out} == brute(near_copies, 80) != brute(near_copies)


def test_enough_bands_for_every_percentage():
    for percent in (50, 80, 85, 100):
        assert (1 - (percent / 100) ** N.BAND_ROWS) ** N.bands_for(percent) <= N.MISSED


def test_odd_rows(docs_of):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (5, text), (5, text), (None, "alone"), (6, None), (6, "other words here")]
    out = sorted((tuple(r) for r in N.near_duplicates(docs_of(rows)).collect()), key=repr)
    want = [(None, 56, 5, False), (5, 56, 5, True), (5, 56, 5, True), (None, 1, None, True), (6, 0, 6, True), (6, 1, 6, True)]
    assert out == sorted(want, key=repr)
    assert N.near_duplicates(docs_of([])).collect() == []


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 5000):
        a = rng.integers(0, 2**63, size, np.uint64)
        b = np.concatenate([a[: size * 2 // 3], rng.integers(0, 2**63, size // 3, np.uint64)])
        sketch = N.sketch_sets([np.unique(a), np.unique(b)])
        assert not (sketch == N._NONE).any()
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketch[0] == sketch[1]).mean() - true) < 0.15


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, 1003), (1003, 1001), (7, 7)]
    random.Random(2).shuffle(links)
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(41)} | {1000: 1000, 1001: 1000, 1003: 1000}
