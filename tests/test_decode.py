"""Payload decoding against a brute-force Python decoder, and the edge cases of the decode rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spikewatch.functions import payloads
from spikewatch.operators import ingest as I
from spikewatch.schemas import RAW
from spikewatch.sources import tables as tb
from tests import brute_decode as B

T0 = dt.datetime(2025, 6, 10, 12, 0, 0)


def records(spark, texts):
    rows = [(None, None if p is None else p.encode("utf-8"), "plant.readings", 0, i, T0) for i, p in enumerate(texts)]
    return spark.createDataFrame(rows, RAW)


def decode_one(spark, payload, mode="lenient"):
    return I.decode_messages(records(spark, [payload]), mode).first()


def utc(*args):
    return dt.datetime(*args)


# Payloads made up for the test, one fault each.
EDGES = [
    (None, "blank"),
    ("", "blank"),
    (" \t\n ", "blank"),
    ("{x", "malformed"),
    ("null", "malformed"),
    ("[1,2]", "malformed"),
    ("42", "malformed"),
    ("{'publisher': 'a', 'readings': [1]}", "malformed"),
    ('{"publisher":"a","readings":[1,NaN]}', "malformed"),
    ('{"publisher":"a","readings":5}', "malformed"),
    ('{"publisher":{"x":1},"readings":[1]}', "malformed"),
    ('{"publisher":"a","readings":[1],"unit":"C"}', "unknown_field"),
    ('{"Publisher":"a","readings":[1]}', "unknown_field"),
    ('{"publisher":"a"}', "bad_readings"),
    ('{"publisher":"a","readings":[1,null]}', "bad_readings"),
    ('{"publisher":"a","readings":["x"]}', "bad_readings"),
    ('{"publisher":"a","readings":["NaN"]}', "bad_readings"),
    ('{"publisher":"a","readings":[1],"time":"not a date"}', "bad_time"),
    ('{"publisher":"a","readings":[1],"time":"2025-06-01T10:00:00.000Z"}', "bad_time"),
]


@pytest.mark.parametrize("payload,reason", EDGES)
def test_reject_reasons(spark, payload, reason):
    row = decode_one(spark, payload)
    assert row.reason == reason
    assert (row.publisher, row.time, row.readings) == (None, None, None)
    assert row.payload == payload


def test_accepted_shapes(spark):
    assert decode_one(spark, '{"publisher":"a","readings":["1.5",2]}').readings == [1.5, 2.0]
    empty = decode_one(spark, '{"publisher":"a","readings":[]}')
    assert empty.reason is None and empty.readings == []
    assert decode_one(spark, '{"readings":[1]}').time == T0
    assert decode_one(spark, '{"readings":[1],"time":1000}').time == utc(1970, 1, 1, 0, 0, 1)
    assert decode_one(spark, '{"readings":[1],"time":"1000"}').time == utc(1970, 1, 1, 0, 0, 1)
    assert decode_one(spark, '{"publisher":76,"readings":[1]}').publisher == "76"
    assert decode_one(spark, '{"readings":[1]}').publisher is None
    assert decode_one(spark, '{"publisher":"s\\u00fcd","readings":[1]}').publisher == "süd"


def test_lenient_and_fraction_times(spark):
    def t(text, mode):
        return decode_one(spark, '{"readings":[1],"time":"%s"}' % text, mode)

    assert t("1970-01-01 00:00:00.000", "lenient").time == utc(1970, 1, 1)
    assert t("2016-01-04 15:07:42.300925", "lenient").time == utc(2016, 1, 4, 15, 12, 42, 925000)
    assert t("2016-01-04 15:07:42.3", "lenient").time == utc(2016, 1, 4, 15, 7, 42, 3000)
    assert t("2016-01-04 15:07:42.3", "fraction").time == utc(2016, 1, 4, 15, 7, 42, 300000)
    assert t("2016-01-04 15:07:42.300925", "fraction").time == utc(2016, 1, 4, 15, 7, 42, 300925)
    assert t("2016-13-32 25:07:42.300925", "lenient").time == utc(2017, 2, 2, 1, 12, 42, 925000)
    assert t("2016-13-32 25:07:42.300925", "fraction").reason == "bad_time"
    assert t("2016-02-30 10:00:00.000", "fraction").reason == "bad_time"


def test_ids_are_stable_and_distinct(spark):
    payload = '{"publisher":"a","readings":[1]}'
    raw = records(spark, [payload, payload])
    ids = [r.id for r in I.assign_ids(raw).orderBy("offset").collect()]
    assert ids[0] != ids[1]
    assert ids == [r.id for r in I.assign_ids(raw).orderBy("offset").collect()]
    assert all(len(i) == 24 and set(i) <= set("0123456789abcdef") for i in ids)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mode", ["lenient", "fraction"])
def test_landed_records_match_brute_force(spark, tables_root, folder, mode):
    raw = I.select_topics(I.distinct_records(tb.read_raw_records(spark, f"{tables_root}/{folder}")))
    got = {(r.topic, r.partition, r.offset): r for r in I.decode_messages(raw, mode).collect()}
    for rec in raw.collect():
        p, t, vals, reason = B.decode(rec.value, rec.timestamp, mode)
        row = got[(rec.topic, rec.partition, rec.offset)]
        assert row.reason == reason, rec.value
        if reason is None:
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert (row.publisher, row.readings, row.time) == (p, vals, t), rec.value


def test_valid_and_rejected_cover_every_record(spark, tables_root):
    raw = I.select_topics(I.distinct_records(tb.read_raw_records(spark, f"{tables_root}/odd")))
    decoded = I.decode_messages(raw)
    assert I.valid_messages(decoded).count() + I.rejected_messages(decoded).count() == raw.count()
    counts = I.reject_reason_counts(decoded).groupBy("topic").agg(F.sum("records").alias("n"))
    per_topic = {r.topic: r.n for r in counts.collect()}
    assert per_topic == {r.topic: r["count"] for r in raw.groupBy("topic").count().collect()}


def test_decode_plan_parses_once_and_shuffles_once(spark, tables_root):
    raw = I.select_topics(tb.read_raw_records(spark, f"{tables_root}/sf0.001"))
    plan = I.decode_messages(I.distinct_records(raw))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan and "Python" not in plan
    assert "PushedFilters: [In(topic" in plan


def test_message_lag_report_matches_brute_force(spark, tables_root):
    from spikewatch.operators import reports as R

    raw = I.select_topics(I.distinct_records(tb.read_raw_records(spark, f"{tables_root}/odd")))
    got = {(r.topic, r.lag_bucket): (r.messages, r.max_lag_s)
           for r in R.message_lag_report(I.decode_records(raw).where(F.col("reason").isNull())).collect()}
    want = {}
    for rec in raw.collect():
        _, t, _, reason = B.decode(rec.value, rec.timestamp, "lenient")
        if reason is not None:
            continue
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        lag = (rec.timestamp - t).total_seconds()
        bucket = ("ahead" if lag < 0 else "under_1m" if lag < 60 else "under_1h" if lag < 3600
                  else "under_1d" if lag < 86400 else "over_1d")
        n, m = want.get((rec.topic, bucket), (0, None))
        want[(rec.topic, bucket)] = (n + 1, lag if m is None else max(m, lag))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-6)


@pytest.mark.parametrize("mode", ["lenient", "fraction"])
def test_normalize_times_matches_brute_force(spark, tables_root, mode):
    import json

    raw = I.select_topics(I.distinct_records(tb.read_raw_records(spark, f"{tables_root}/odd")))
    got = {(r.topic, r.partition, r.offset): (r.time_text, r.time) for r in I.normalize_times(raw, mode).collect()}
    want = {}
    for rec in raw.collect():
        if rec.value is None:
            continue
        try:
            obj = json.loads(rec.value.decode("utf-8", "replace"), parse_constant=B._reject_constant,
                             object_pairs_hook=B._no_duplicates)
        except (ValueError, B._Reject):
            continue
        if not isinstance(obj, dict) or not rec.value.rstrip().endswith(b"}"):
            continue
        t = obj.get("time")
        if isinstance(t, bool) or not isinstance(t, (int, str)):
            continue
        text = str(t)
        when = B._millis(t) if isinstance(t, int) else B.parse_time_text(t, mode)
        if when is not None:
            when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
        want[(rec.topic, rec.partition, rec.offset)] = (text, when)
    assert got == want


@pytest.mark.parametrize(
    "text, publisher, reason",
    [
        # Deliberately faulty or unusual payloads, made up for the test.
        ('{"publisher":"a","readings":[1]} junk}', None, "malformed"),
        ('{"publisher":"a","readings":[1]},{"publisher":"a","readings":[1]}', None, "malformed"),
        ('{"publisher":"a","readings":[1]}]', None, "malformed"),
        (' {"publisher":"a","readings":[1]}\n', "a", None),
        ('{"publisher":"a","readings":[1],"time":1749214648183.0}', "a", None),
        ('{"publisher":"a","readings":[1],"time":1.749214648183e12}', "a", None),
        ('{"publisher":"a","readings":[1],"time":"2025-06-06 12:57:28.183\\n"}', None, "bad_time"),
        ('{"publisher":"a","readings":["1d"]}', None, "bad_readings"),
        ('{"publisher":"a","readings":["0x1p3"]}', None, "bad_readings"),
        ('{"publisher":"a","readings":["1.5e0", 2]}', "a", None),
        ('{"publisher":1.50,"readings":[1]}', "1.50", None),
        ('{"publisher": 1e3,"readings":[1]}', "1e3", None),
    ],
)
def test_strict_payloads(spark, text, publisher, reason):
    row = spark.createDataFrame([(text.encode(),)], "value binary").selectExpr("value", "timestamp'2025-06-20' as timestamp")
    out = payloads.decode_payloads(row).selectExpr("publisher", "reason", "unix_millis(time) as ms").first()
    assert (out.publisher, out.reason) == (publisher, reason)
    if "1749214648183" in text or "e12" in text:
        assert out.ms == 1749214648183


def test_large_epoch_times(spark):
    """Times after the year 9999 are kept, and an integer that no timestamp can hold is still a time text."""
    values = ["1749214648183000", "9223372036854776", "12345678901234567890", "-5", "1" * 60, "5.0", "1e3"]
    rows = [('{"readings":[1],"time":%s}' % v).encode() for v in values]
    raw = spark.createDataFrame([(v, "t", 0, i) for i, v in enumerate(rows)], "value binary, topic string, partition int, offset long")
    raw = raw.withColumn("timestamp", F.lit(T0))
    got = I.decode_messages(raw).select("offset", "reason", F.unix_micros("time").alias("at")).orderBy("offset").collect()
    assert [(r.reason, r["at"]) for r in got] == [
        (None, 1749214648183000000), ("bad_time", None), ("bad_time", None), (None, -5000), ("bad_time", None), (None, 5000), (None, 1000000)
    ]
    texts = I.normalize_times(raw).select("offset", "time_text", F.unix_micros("time").alias("at")).orderBy("offset").collect()
    assert [(r.time_text, r["at"]) for r in texts] == [
        (values[0], 1749214648183000000), (values[1], None), (values[2], None), ("-5", -5000), (values[4], None)
    ]
