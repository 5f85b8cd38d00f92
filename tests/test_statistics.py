"""Per-message statistics and the MAD detector against fixed vectors and brute-force Python."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from spikewatch.operators import enrich as E

# Detector vectors: (readings, flagged readings in input order).
VECTORS = [
    ([], []),
    ([0], []),
    ([1], []),
    ([-1], []),
    ([-1, 1], []),
    ([1, 1, 0, 2], []),
    ([1, 1, 1, 1], []),
    ([1, 1, 0], [0]),
    ([1, 1, 0, 100], [100]),
    ([1, 1, 0, 1.5, 2.5, 3.5, 5, 7, 8, 9], [8, 9]),
    ([1, 1, 0, 1.5, 2.5, 3.5, 5, 7, 8, 9, -5], [8, 9, -5]),
    ([1, 13, 192, 7, 8, 99, 1014, 4], [192, 99, 1014]),
    ([5, 5, 5, 5, 105, 6, 7, 7, 105, 5, 2, 102, 6, 3], [105, 105, 2, 102, 3]),
    ([6, 5, 4, 107, 5, 5, 7, 7, 2, 6, 104, 2, 105], [107, 2, 104, 2, 105]),
    ([107, 7, 7, 5, 105, 4, 102, 7, 7, 102], [107, 105, 102, 102]),
    ([5, 3, 104, 4, 6, 4, 3, 4, 6, 2, 7], [104, 7]),
]

# Enriched messages whose statistics must match to the last digit: readings, outliers, median, mean, sd.
GOLDEN = [
    ([1, 13, 192, 7, 8, 99, 1014, 4], [192, 99, 1014], 10.5, 167.25, 348.74868151312467),
    ([2, 107, 4, 7, 3, 3, 7, 7, 105, 4, 6], [107, 105], 6.0, 23.18181818181818, 40.98735947049573),
    ([103, 6, 104, 7, 102, 7, 2, 5, 3, 3, 2, 6, 5], [103, 104, 102], 6.0, 27.30769230769231, 43.18638793143162),
]


def messages(spark, arrays):
    rows = [(i, [float(x) for x in a]) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "message_id long, readings array<double>")


def test_detector_vectors(spark):
    out = E.enrich_messages(messages(spark, [v for v, _ in VECTORS])).orderBy("message_id").collect()
    for row, (_, want) in zip(out, VECTORS):
        assert len(row.outliers) == 1
        assert row.outliers[0].detectionMethod == "local_MedAbsDev"
        assert row.outliers[0].readings == [float(x) for x in want]


def test_golden_statistics_to_the_last_digit(spark):
    out = E.enrich_messages(messages(spark, [g[0] for g in GOLDEN])).orderBy("message_id").collect()
    for row, (_, flagged, median, mean, sd) in zip(out, GOLDEN):
        assert row.outliers[0].readings == [float(x) for x in flagged]
        assert (row.stats.median, row.stats.mean, row.stats.sd) == (median, mean, sd)


def test_empty_and_single_reading(spark):
    empty, single = E.enrich_messages(messages(spark, [[], [4]])).orderBy("message_id").collect()
    assert all(math.isnan(x) for x in empty.stats)
    assert empty.outliers[0].readings == []
    assert tuple(single.stats) == (4.0, 4.0, 0.0)


def brute(readings):
    n = len(readings)
    if n == 0:
        return math.nan, math.nan, math.nan, math.nan, [], []
    med = statistics.median(readings)
    mad = statistics.median([abs(x - med) for x in readings])
    scores = [(math.nan if x == med else math.inf) if mad == 0 else abs(x - med) / mad for x in readings]
    flagged = [x for x, s in zip(readings, scores) if not math.isnan(s) and s > 2]
    sd = 0.0 if n == 1 else statistics.stdev(readings)
    return med, statistics.fmean(readings), sd, mad, scores, flagged


def test_random_messages_match_brute_force(spark):
    rng = random.Random(7)
    arrays = []
    for _ in range(300):
        n = rng.choice([0, 1, 2, 3, 5, 8, 13, 40])
        base = rng.choice([[1.0, 2.0, 3.0], [0.5], [-7.25, 7.25, 100.0, 1e6]])
        arrays.append([rng.choice(base) + rng.choice([0, 0, 0, rng.uniform(-50, 50)]) for _ in range(n)])
    df = messages(spark, arrays)
    got = E.mad_scores(E.readings_mad(E.enrich_messages(df))).orderBy("message_id").collect()
    for row, arr in zip(got, arrays):
        med, mean, sd, mad, scores, flagged = brute(arr)
        for a, b in [(row.stats.median, med), (row.stats.mean, mean), (row.stats.sd, sd), (row.mad, mad)]:
            assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert row.outliers[0].readings == flagged
        assert len(row.scores) == len(scores)
        for a, b in zip(row.scores, scores):
            assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9)


def test_permuting_readings_keeps_median_and_mad(spark):
    rng = random.Random(3)
    base = [rng.uniform(-10, 10) for _ in range(25)] + [5.0, 5.0, 5.0]
    shuffled = base[:]
    rng.shuffle(shuffled)
    a, b = E.readings_mad(E.readings_median(messages(spark, [base, shuffled]))).orderBy("message_id").collect()
    assert (a.median, a.mad) == (b.median, b.mad)


def test_outliers_are_a_subsequence(spark):
    rng = random.Random(11)
    arrays = [[float(rng.randint(0, 9)) + (100 if rng.random() < 0.25 else 0) for _ in range(rng.randint(0, 30))]
              for _ in range(100)]
    for row in E.enrich_messages(messages(spark, arrays)).collect():
        it = iter(row.readings)
        assert all(any(x == y for y in it) for x in row.outliers[0].readings)


def test_detectors_each_add_one_entry(spark):
    dets = [E.mad_detector("wide", 3.0), E.mad_detector("local_MedAbsDev", 2.0), E.mad_detector("narrow", 0.5)]
    out = E.apply_detectors(messages(spark, [[1, 1, 0, 1.5, 2.5, 3.5, 5, 7, 8, 9], []]), dets).orderBy(
        "message_id").collect()
    assert [o.detectionMethod for o in out[0].outliers] == ["wide", "local_MedAbsDev", "narrow"]
    assert out[0].outliers[1].readings == [8.0, 9.0]
    assert [o.readings for o in out[1].outliers] == [[], [], []]


def test_enrichment_plan_has_no_shuffle_no_python_and_two_sorts(spark):
    df = spark.range(10).select(F.col("id").alias("message_id"),
                                F.array(F.col("id").cast("double"), F.lit(1.0)).alias("readings"))
    for q in [E.enrich_messages(df), E.messages_with_outliers(df)]:
        plan = q._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("sort_array(") == 2


def test_any_number_of_configured_detectors(spark):
    config = spark.createDataFrame([(i, f"d{i}", float(i % 7)) for i in range(65)][::-1], "position int, method string, threshold double")
    messages = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0, 50.0]), (2, [])], "message_id long, readings array<double>")
    out = {r.message_id: r.outliers for r in E.apply_detector_table(messages, config).collect()}
    want = {r.message_id: r.outliers for r in E.apply_detectors(messages, [E.mad_detector(f"d{i}", i % 7) for i in range(65)]).collect()}
    assert out == want and len(out[1]) == 65


def _median(values):
    s = sorted(values)
    low, high = s[(len(s) - 1) // 2], s[len(s) // 2]
    return low + 0.5 * (high - low)


def _flagged(readings, threshold):
    if not readings:
        return []
    m = _median(readings)
    mad = _median([abs(x - m) for x in readings])
    return [i for i, x in enumerate(readings) if (x != m if mad == 0 else abs(x - m) / mad > threshold)]


def test_detector_and_publisher_reports_equal_plain_python(spark, tables_root):
    import math
    from collections import defaultdict

    from spikewatch.plans import jobs

    data = f"{tables_root}/odd"
    messages = spark.read.parquet(f"{data}/messages.parquet").selectExpr(
        "message_id", "publisher", "unix_micros(time) as t", "readings"
    ).collect()
    config = sorted(tuple(r) for r in spark.read.parquet(f"{data}/detector_config.parquet").select("position", "method", "threshold").collect())

    groups = {}
    for m in messages:
        by_places = defaultdict(list)
        for position, method, threshold in config:
            by_places[tuple(_flagged(m.readings, threshold))].append((position, method))
        for places, own in by_places.items():
            groups[m.message_id, own[0][0]] = ([p for p, _ in own], [n for _, n in own], list(places))
    got = {(r.message_id, r.first_position): (r.positions, r.methods, r.flagged) for r in jobs.detector_agreement(spark, data).collect()}
    assert got == groups

    hours, days = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, []])
    for m in messages:
        hour = hours[m.publisher, m.t // 3_600_000_000]
        hour[0] += len(m.readings)
        hour[1] += len(_flagged(m.readings, 2))
        day = days[m.publisher, m.t // 86_400_000_000]
        day[0] += 1
        day[1] += len(m.readings)
        day[2] += [_median(m.readings)] if m.readings else []
    want, last = {}, {}
    for (publisher, hour), (n, flagged) in sorted(hours.items(), key=lambda x: x[0][1]):
        burst = n > 0 and flagged / n > 0.25
        want[publisher, hour] = (n, flagged, burst, burst and not last.get(publisher, False))
        last[publisher] = burst
    bursts = jobs.outlier_bursts(spark, data).selectExpr("*", "unix_micros(hour) div 3600000000 as h").collect()
    assert {(r.publisher, r.h): (r.readings, r.flagged, r.burst, r.started) for r in bursts} == want

    daily = jobs.publisher_daily_stats(spark, data).selectExpr("*", "unix_date(day) as d").collect()
    assert len(daily) == len(days)
    for r in daily:
        n, readings, medians = days[r.publisher, r.d]
        assert (r.messages, r.readings) == (n, readings)
        assert r.level is None if not medians else math.isclose(r.level, _median(medians), rel_tol=1e-12)
