"""The set-based change-log merge equals applying the changes one by one."""

import datetime as dt
import random

import pytest

from spikewatch.operators import changes as C
from spikewatch.schemas import RESULT, RESULT_FIELDS
from spikewatch.sources import tables as tb

CHANGE_SCHEMA = (
    "change_id long, requested_at timestamp, op string, id string, set_fields array<string>, "
    "publisher string, time timestamp, readings array<double>, "
    "outliers array<struct<detectionMethod:string,readings:array<double>>>, "
    "stats struct<median:double,mean:double,sd:double>"
)


def fold(stored, changes, ops):
    """Applies the changes in change_id order, one at a time."""
    state = {r["id"]: dict(r) for r in stored}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        if c["op"] not in ops:
            continue
        supplied = {f: (c[f] if f in (c["set_fields"] or []) else None) for f in RESULT_FIELDS}
        if c["op"] in ("POST", "PUT"):
            state[c["id"]] = {"id": c["id"], **supplied}
        elif c["op"] == "DELETE":
            state.pop(c["id"], None)
        elif c["id"] in state:
            for f in c["set_fields"] or []:
                state[c["id"]][f] = c[f]
    return state


def random_log(rng, ids, n):
    t0 = dt.datetime(2025, 6, 2)
    log = []
    for i in range(n):
        op = rng.choice(["POST", "PUT", "PATCH", "DELETE"])
        fields = None if op == "DELETE" else rng.sample(RESULT_FIELDS, rng.randint(0, 5))
        pub = rng.choice([None, "p1", "p2 "])  # a supplied null and a padded name, made up for the test
        log.append((rng.randint(1, 10**6) * 100 + i, t0, op, rng.choice(ids), fields, pub, t0 + dt.timedelta(seconds=i),
                    [float(i)], [("local_MedAbsDev", [float(i)])], (float(i), float(i), 0.0)))
    return log


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_equals_sequential_application(spark, seed):
    rng = random.Random(seed)
    stored_rows = [(f"s{i}", f"p{i % 3}", None, [1.0], None, (1.0, 1.0, 0.0)) for i in range(8)]
    stored = spark.createDataFrame(stored_rows, RESULT)
    log = spark.createDataFrame(random_log(rng, [f"s{i}" for i in range(10)], 60), CHANGE_SCHEMA)
    for name, ops in [("insert_results", ("POST",)), ("upsert_results", ("PUT",)), ("patch_results", ("PATCH",)),
                      ("delete_results", ("DELETE",)), ("apply_result_changes", C.OPS)]:
        got = {r["id"]: r.asDict(recursive=True) for r in getattr(C, name)(stored, log).collect()}
        want = fold([r.asDict(recursive=True) for r in stored.collect()],
                    [r.asDict(recursive=True) for r in log.collect()], ops)
        assert got == want, name


def test_merge_on_the_landed_log(spark, tables_root):
    data = f"{tables_root}/odd"
    stored = tb.read_stored_results(spark, data)
    log = tb.read_table(spark, data, "result_changes")
    got = {r["id"]: r.asDict(recursive=True) for r in C.apply_result_changes(stored, log).collect()}
    want = fold([r.asDict(recursive=True) for r in stored.collect()], [r.asDict(recursive=True) for r in log.collect()],
                C.OPS)
    assert got.keys() == want.keys()
    assert got == want


def test_truncated_snapshot_keeps_the_schema(spark, tables_root):
    import tempfile

    from spikewatch.sources import store

    path = tempfile.mkdtemp(prefix="truncate-") + "/collection"
    store.truncate_snapshot(tb.read_stored_results(spark, f"{tables_root}/sf0.001"), path)
    empty = spark.read.parquet(path)
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in RESULT]


def test_repair_leaves_unusable_readings_and_changes_nothing_twice(spark):
    from spikewatch.operators.enrich import repair_stored_results
    from spikewatch.schemas import RESULT

    nan, inf = float("nan"), float("inf")
    old = ([("older", [9.0])], (1.0, 2.0, 3.0))
    readings = [None, [1.0, None], [nan], [1.0, inf], [], [5.0], [1.0, 2.0, 3.0, 90.0]]
    results = spark.createDataFrame([(str(i), None, None, r, *old) for i, r in enumerate(readings)], RESULT)
    once = repair_stored_results(results)
    got = {int(r.id): r for r in once.collect()}
    assert all(got[i].outliers[0].detectionMethod == "older" and got[i].stats.median == 1 for i in range(4))
    assert [got[i].outliers[0].readings for i in (4, 5, 6)] == [[], [], [90.0]]
    assert got[5].stats.sd == 0 and got[6].stats.median == 2.5
    assert repr(sorted(repair_stored_results(once).collect())) == repr(sorted(once.collect()))
