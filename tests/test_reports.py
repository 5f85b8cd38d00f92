"""Reports against plain Python over small tables with odd rows."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from spikewatch.operators import changes as C
from spikewatch.operators import reports as R
from spikewatch.schemas import RESULT_FIELDS
from spikewatch.sources import tables as tb
from tests.compare import norm

T0 = dt.datetime(2025, 6, 20, 12, 0, 0)


def score(x, m, mad):
    return (math.inf if x != m else 0.0) if mad == 0 else abs(x - m) / mad


@pytest.fixture(scope="module")
def messages(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        publisher = rng.choice(["busy", "busy", "busy", "b ", "B", None, f"p{i % 9}"])
        readings = [float(rng.choice([1, 2, 3, 50])) if publisher == "busy" else rng.gauss(0, 1) for _ in range(rng.randint(0, 14))]
        rows.append((i, publisher, T0 + dt.timedelta(hours=rng.randint(0, 60)), readings))
    rows += [(900 + i, "flat", T0, [1.0, 1.0, 1.0, 2.0]) for i in range(5)] + [(990, "silent", T0, [])]
    df = spark.createDataFrame(rows, "message_id long, publisher string, time timestamp, readings array<double>")
    return rows, df.repartition(3)


def test_thresholds_flag_at_most_one_in_twenty(messages):
    rows, df = messages
    scores = defaultdict(list)
    for _, p, _, r in rows:
        if r:
            m = statistics.median(r)
            scores[p] += [score(x, m, statistics.median(abs(y - m) for y in r)) for x in r]
    got = {r.publisher: r for r in R.calibrate_thresholds(df).collect()}
    assert set(got) == set(scores)
    for p, found in scores.items():
        row = got[p]
        assert (row.readings, row.flagged_now) == (len(found), sum(s > 2 for s in found))
        fitting = [t for t in [0.0, *found] if t < math.inf and sum(s > t for s in found) <= len(found) / 20]
        if fitting:
            assert row.threshold == pytest.approx(min(fitting), rel=1e-12)
            assert row.flagged == sum(s > row.threshold for s in found)
        else:
            assert (row.threshold, row.flagged) == (None, None)
    assert got["flat"].threshold is None


def test_levels_of_days(messages):
    rows, df = messages
    days, n = defaultdict(list), Counter()
    for _, p, t, r in rows:
        n[p, t.date()] += 1
        if r:
            days[p, t.date()].append(statistics.median(r))
    got = {(r.publisher, r.day): r for r in R.publisher_daily_stats(df).collect()}
    assert {k: r.messages for k, r in got.items()} == n
    for k, r in got.items():
        assert r.level == (pytest.approx(statistics.median(days[k])) if k in days else None)


def test_spellings(spark):
    names = ["Ab", "ab ", "ab ", "AB", "\tAb", "Ab", "a b", "A  b", "\u00c9", "\u00e9", "E\u0301", "solo", "solo", None, "", " "]
    half = [spark.createDataFrame([(n,) for n in names[i::2]], "publisher string") for i in range(2)]
    got = {r.publisher: (r.name, r.uses) for r in R.publisher_spellings(*half).collect()}
    assert got == {
        "Ab": ("Ab", 2), "ab ": ("Ab", 2), "AB": ("Ab", 1), "\tAb": ("Ab", 1),
        "\u00c9": ("\u00c9", 1), "\u00e9": ("\u00c9", 1), "": ("", 1), " ": ("", 1),
    }


def test_versions_follow_the_log_one_by_one(spark, tables_root):
    data = f"{tables_root}/odd"
    stored, log = tb.read_stored_results(spark, data), tb.read_table(spark, data, "result_changes")
    current, want = {}, []
    for r in stored.collect():
        current[r.id] = [r.id, 1, None, None, None, *[r[f] for f in RESULT_FIELDS]]
        want.append(current[r.id])
    seen = Counter(current.keys())
    for c in sorted(log.collect(), key=lambda c: c.change_id):
        old = current.pop(c.id, None)
        if old:
            old[4] = c.change_id
        if c.op == "DELETE" or (c.op == "PATCH" and not old):
            continue
        supplied = c.set_fields or []
        values = [c[f] if f in supplied else old[5 + i] if c.op == "PATCH" else None for i, f in enumerate(RESULT_FIELDS)]
        seen[c.id] += 1
        current[c.id] = [c.id, seen[c.id], c.change_id, c.requested_at, None, *values]
        want.append(current[c.id])
    got = C.result_versions(stored, log)
    assert sorted((norm(tuple(r)) for r in got.collect()), key=repr) == sorted((norm(tuple(r)) for r in want), key=repr)
    standing = got.where("ended_by is null").select("id", *RESULT_FIELDS)
    merged = C.apply_result_changes(stored, log)
    assert sorted((norm(tuple(r)) for r in standing.collect()), key=repr) == sorted((norm(tuple(r)) for r in merged.collect()), key=repr)
