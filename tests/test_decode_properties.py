"""The Spark decoder and the plain-Python decoder agree on generated payloads (made up for the test)."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.operators import ingest as I
from tests import brute_decode as B
from tests.test_decode import T0, records

numbers = st.one_of(
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
)
elements = st.one_of(
    numbers, numbers.map(str), st.none(), st.booleans(), st.sampled_from(["x", "NaN", "Infinity", " 4 ", "1e3"]),
    st.just([1]), st.just({"a": 1}),
)
times = st.one_of(
    st.builds(lambda ms: ms, st.integers(min_value=0, max_value=4 * 10**12)),
    st.builds(lambda ms: str(ms), st.integers(min_value=0, max_value=4 * 10**12)),
    st.builds(
        lambda y, mo, d, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}.{f}",
        st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 33), st.integers(0, 26),
        st.integers(0, 61), st.integers(0, 61), st.from_regex(r"\A[0-9]{1,7}\Z"),
    ),
    st.sampled_from(["", "yesterday", "2025-06-01T10:00:00.000Z", "2025/06/01 10:00", None]),
    st.just(1.5), st.just(True), st.just([1]),
)
publishers = st.one_of(st.text(max_size=8), st.integers(0, 999), st.none(), st.booleans(), st.just({"x": 1}), st.just([1]))
keys = st.sampled_from(["publisher", "time", "readings", "unit", "Publisher"])


@st.composite
def payloads(draw):
    chosen = draw(st.lists(keys, unique=True, max_size=4))
    obj = {}
    for k in chosen:
        if k in ("publisher", "Publisher"):
            obj[k] = draw(publishers)
        elif k == "time":
            obj[k] = draw(times)
        elif k == "readings":
            obj[k] = draw(st.one_of(st.lists(elements, max_size=6), numbers, st.none()))
        else:
            obj[k] = "x"
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    return draw(st.sampled_from([text, text, text, text.replace('"', "'"), text[:-1], " " + text + "\n", "null"]))


@settings(max_examples=3, deadline=None)
@given(st.lists(payloads(), min_size=150, max_size=150))
def test_decoders_agree(spark, batch):
    got = {r.offset: r for r in I.decode_messages(records(spark, batch)).collect()}
    for offset, payload in enumerate(batch):
        p, t, vals, reason = B.decode(payload.encode("utf-8"), T0, "lenient")
        row = got[offset]
        assert row.reason == reason, payload
        if reason is None:
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert (row.publisher, row.readings, row.time) == (p, vals, t), payload
