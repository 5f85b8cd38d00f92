"""Time parsing against the plain-Python reading, over generated field values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spikewatch.functions import times
from tests import brute_decode as B

field = st.integers(min_value=0, max_value=99)
texts = st.builds(
    lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}.{frac}",
    st.integers(min_value=1, max_value=9998), field, field, field, field, field,
    st.from_regex(r"\A[0-9]{1,9}\Z"),
)
odd_texts = st.sampled_from(["", "yesterday", "2025/06/01 10:00", "2025-06-01T10:00:00.000Z", "2025-06-01 10:00:00",
                             "1749214648183", "0", "1749214648183000", "9223372036854775", "9223372036854776", "12345678901234567890", "2025-06-01 10:00:00.", "2025-6-1 10:00:00.000"])


def _micros(t):
    return (t - B.EPOCH) // dt.timedelta(microseconds=1) if isinstance(t, dt.datetime) else t


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(texts, odd_texts), min_size=300, max_size=300))
def test_both_modes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = df.select("t", F.unix_micros(times.text_time(F.col("t"), "lenient")).alias("l"),
                    F.unix_micros(times.text_time(F.col("t"), "fraction")).alias("f")).collect()
    for row in out:
        assert row.l == _micros(B.parse_time_text(row.t, "lenient")), row.t
        assert row.f == _micros(B.parse_time_text(row.t, "fraction")), row.t


def test_utc_text_ignores_the_session_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1451920362925999) AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(times.utc_text(F.col("ts")).alias("a"), times.utc_text(F.col("ts"), iso=True).alias("b")).first()
        assert (row.a, row.b) == ("2016-01-04 15:12:42.925", "2016-01-04T15:12:42.925Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
