"""Mixing sources: shares, exact budgets, and which documents are taken."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from spikewatch.llm import mixing as M

SCHEMA = "doc_id long, text string, source string, size string, draw int"


def shares(sizes):
    """Targets by handing out the excess again and again, in exact fractions."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, excess, open_to = dict.fromkeys(order, Fraction(0)), Fraction(sum(sizes.values())), set(order)
    while excess and open_to:
        given = sum(weight[s] for s in open_to)
        target = {s: t + (excess * weight[s] / given if s in open_to else 0) for s, t in target.items()}
        excess = sum(max(t - 3 * sizes[s], 0) for s, t in target.items())
        target = {s: min(t, Fraction(3 * sizes[s])) for s, t in target.items()}
        open_to = {s for s in open_to if target[s] < 3 * sizes[s]}
    return target


@pytest.mark.parametrize("seed", range(5))
def test_subsets_are_as_close_as_can_be(seed):
    rng = random.Random(seed)
    lengths = np.array(sorted(rng.sample(range(3, 60), 5)))
    counts = np.array([rng.randint(0, 3) for _ in lengths])
    budget = rng.randint(0, int((lengths * counts).sum()) + 20)
    taken = M.closest_subset(lengths, counts, budget, seed)
    assert (taken >= 0).all() and (taken <= counts).all()
    sums = [sum(l * n for l, n in zip(lengths, some)) for some in itertools.product(*[range(c + 1) for c in counts])]
    assert abs((lengths * taken).sum() - budget) == min(abs(s - budget) for s in sums)


@pytest.mark.parametrize("exact", [500, 100_000])
def test_a_large_source_is_planned_exactly_and_keeps_its_lengths(exact):
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(np.append(rng.geometric(0.01, 20_000), [90_000, 400_000]), return_counts=True)
    budget = int((lengths * counts).sum() * 0.4)
    taken = M.plan_source(lengths, counts, budget, exact)
    assert (taken >= 0).all() and (taken <= counts).all()
    assert (lengths * taken).sum() == budget
    short = lengths < 100
    assert abs(taken[short].sum() / taken.sum() - counts[short].sum() / counts.sum()) < 0.05


def mixed(spark, rows):
    df = spark.createDataFrame([(i, t, s, "x", 0) for i, t, s in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in M.mix_documents(df).collect()), key=repr)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = []
    for n, source in enumerate(["b", "a", "\u00e9", "", None, "tiny", "z"]):
        for _ in range([150, 40, 60, 30, 50, 2, 200][n]):
            rows.append((len(rows), " ".join("w" for _ in range(rng.randint(1, 40))), source))
    rows += [(len(rows) + i, "same words here", "b") for i in range(300)]  # one length holds a third of all rows
    rows += [(9001, None, "a"), (9002, " \n", "a"), (9003, None, "empty")]
    got = mixed(spark, rows)
    assert got == mixed(spark, rows[::-1])
    by_id = {r[0]: r for r in got}
    assert len(got) == len(by_id) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sizes, taken = {}, {}
    for i, _, s in rows:
        sizes[s] = sizes.get(s, 0) + size[i]
        taken[s] = taken.get(s, 0) + by_id[i][4]
        assert by_id[i][1] == size[i] and by_id[i][4] in [size[i] * k for k in range(4)]
    target = shares(sizes)
    for i, _, s in rows:
        assert by_id[i][2] == sizes[s] and by_id[i][3] == pytest.approx(float(target[s]))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1, s


def test_repeated_rows_and_nothing(spark):
    assert mixed(spark, []) == []
    assert mixed(spark, [(1, None, None), (2, "", "a")]) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    rows = [(None, "a b", "s")] * 3 + [(1, "a b c", "t")] * 4
    got = mixed(spark, rows)
    assert len(got) == 7 and sum(r[4] for r in got) in (17, 18, 19)
