"""Audits, lookups and reports of the service over whole tables, against plain Python."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import pytest

from spikewatch.plans import jobs
from spikewatch.sources import tables as tb

FOLDERS = ["sf0.001", "odd"]
SUBSCRIBED = {"plant.readings", "plant.readings.backfill", "lab.readings"}


@pytest.fixture(params=FOLDERS)
def data(request, tables_root):
    return f"{tables_root}/{request.param}"


def summary(readings):
    """Median, mean, sd and outliers of a list of readings."""
    if not readings:
        return math.nan, math.nan, math.nan, []
    middle = statistics.median(readings)
    mad = statistics.median(abs(x - middle) for x in readings)
    flagged = [x for x in readings if (abs(x - middle) / mad > 2 if mad else x != middle)]
    sd = statistics.stdev(readings) if len(readings) > 1 else 0.0
    return middle, statistics.fmean(readings), sd, flagged


def close(a, b):
    if a is None:
        return False
    return math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9)


def first_list(outliers):
    """The readings of the service's own detector, or None."""
    return next((list(o.readings) for o in outliers or [] if o.detectionMethod == "local_MedAbsDev"), None)


def day(time):
    return time and time.date()


def test_stored_results_are_rechecked(spark, data):
    stored = {r.id: r for r in tb.read_stored_results(spark, data).collect() if r.readings is not None}
    found = jobs.recheck_stored_results(spark, data).collect()
    assert sorted(r.id for r in found) == sorted(stored)
    for r in found:
        old, (median, mean, sd, flagged) = stored[r.id], summary(stored[r.id].readings)
        assert close(r.median, median) and close(r.mean, mean)
        assert close(r.sd, sd) or abs(r.sd - sd) < 1e-9
        values = old.stats or (None, None, None)
        assert (r.median_ok, r.mean_ok) == (close(values[0], median), close(values[1], mean))
        assert r.sd_ok == close(values[2], sd) or abs(values[2] - sd) < 1e-9
        assert r.outliers_ok == (first_list(old.outliers) == flagged)


def test_rates_of_flagged_readings(spark, data):
    want = defaultdict(lambda: [0, 0, 0])
    for r in tb.read_stored_results(spark, data).collect():
        numbers = (1, len(r.readings or []), len(first_list(r.outliers) or []))
        key = r.publisher, day(r.time)
        want[key] = [a + b for a, b in zip(want[key], numbers)]
    found = jobs.publisher_outlier_rates(spark, data).collect()
    assert {(r.publisher, r.day): [r.messages, r.readings, r.flagged] for r in found} == want
    assert len(found) == len(want)
    assert all(r.flagged_share == (r.flagged / r.readings if r.readings else None) for r in found)


def test_requests_by_id_find_their_rows(spark, data):
    stored = {r.id: r for r in tb.read_stored_results(spark, data).collect()}
    asked = [r for r in tb.read_table(spark, data, "api_requests").collect() if r.route == "by_id"]
    answers = {r.request_id: r for r in jobs.result_by_id(spark, data).collect()}
    assert sorted(answers) == sorted(r.request_id for r in asked)
    for r in asked:
        answer, row = answers[r.request_id], stored.get(r.doc_id)
        assert answer.found == (row is not None)
        assert (answer.id, answer.publisher, answer.time) == ((row.id, row.publisher, row.time) if row else (None, None, None))
    times = Counter(r.doc_id for r in asked if r.doc_id is not None)
    exist = jobs.result_ids_exist(spark, data).collect()
    assert {r.doc_id: (r.exists, r.requests) for r in exist} == {i: (i in stored, n) for i, n in times.items()}
    assert len(exist) == len(times)


def test_retried_payloads_are_counted(spark, data):
    records = {(r.topic, r.partition, r.offset): r.value for r in tb.read_raw_records(spark, data).collect() if r.topic in SUBSCRIBED}
    copies = Counter((topic, value and bytes(value)) for (topic, _, _), value in records.items())
    want = {}
    for (topic, value), n in copies.items():
        old = want.get(topic, (0, 0, 0))
        want[topic] = (old[0] + n, old[1] + (value is not None), old[2] + (n if n > 1 and value is not None else 0))
    found = jobs.payload_retry_counts(spark, data).collect()
    assert {r.topic: (r.records, r.distinct_payloads, r.retried_records) for r in found} == want


def test_levels_that_are_off_for_the_day(spark, data):
    levels = defaultdict(dict)
    for r in tb.read_messages(spark, data).collect():
        if r.publisher is not None and r.readings:
            levels[r.publisher, day(r.time)][r.message_id] = statistics.median(r.readings)
    want = {i: key for key, found in levels.items() for i, x in found.items() if x in summary(list(found.values()))[3]}
    found = jobs.message_level_outliers(spark, data).collect()
    assert {r.message_id: (r.publisher, r.day) for r in found} == want
    assert all(r.day_level == pytest.approx(statistics.median(levels[r.publisher, r.day].values())) for r in found)


def test_silent_stretches(spark, data):
    seen = defaultdict(set)
    for r in tb.read_messages(spark, data).collect():
        seen[r.publisher].add(r.time)
    latest, want = max(t for times in seen.values() for t in times), set()
    seen.pop(None, None)
    for publisher, times in seen.items():
        ordered = [*sorted(times), None]
        gaps = zip(ordered, ordered[1:])
        want |= {(publisher, a, b) for a, b in gaps if (b or latest) - a > dt.timedelta(hours=24)}
    found = jobs.publisher_outages(spark, data).collect()
    assert {(r.publisher, r.last_seen, r.resumed_at) for r in found} == want
    assert len(found) == len(want)


def test_a_stream_ingests_only_the_topics_it_is_given(spark, data):
    """Its results are those that a backfill of the same topics gives."""
    chosen = jobs.valid_messages(spark, data).where("topic in ('plant.readings', 'lab.readings')")
    want = Counter((r.publisher, r.time, tuple(r.readings)) for r in chosen.collect())
    rows = jobs.stream_multi_topic_ingest(spark, data).collect()
    assert Counter((r.publisher, r.time, tuple(r.readings)) for r in rows) == want
    assert len({r.id for r in rows}) == len(rows)
    for r in rows:
        median, _, _, flagged = summary(r.readings)
        assert close(r.stats.median, median)
        assert first_list(r.outliers) == flagged
