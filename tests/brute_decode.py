"""A plain-Python decoder of message payloads, used to check the Spark decoder row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
KEYS = {"publisher", "time", "readings"}
LENIENT = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d+)$")
FRACTION = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{1,6})$")


class _Reject(Exception):
    pass


def _reject_constant(name):
    raise _Reject(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate")
    return dict(pairs)


def _load(text):
    try:
        return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except (ValueError, _Reject, RecursionError):
        return _Reject


def _millis(ms):
    """A ``datetime``, or microseconds since the epoch where that can't hold the time."""
    if not (-(2**63) < ms * 1000 < 2**63):
        return None
    if not (-62135596800000 <= ms <= 253402300799999):
        return ms * 1000
    return EPOCH + dt.timedelta(milliseconds=ms)


def lenient(text):
    m = LENIENT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, f = (int(g) for g in m.groups())
    if not 1 <= y <= 9999:
        return None
    years, month0 = divmod(mo - 1, 12)
    # The calendar repeats every 400 years, which are 146,097 days.
    cycles, year = divmod(y + years - 2000, 400)
    base = dt.datetime(2000 + year, month0 + 1, 1, tzinfo=dt.timezone.utc)
    days = (base - EPOCH).days + 146097 * cycles + d - 1
    return _millis((((days * 24 + h) * 60 + mi) * 60 + s) * 1000 + f)


def fraction(text):
    m = FRACTION.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int(m.group(7).ljust(6, "0"))
    if not (1 <= y <= 9999 and h <= 23 and mi <= 59 and s <= 59):
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def parse_time_text(text, mode):
    if re.fullmatch(r"\d+", text):
        return _millis(int(text))
    return lenient(text) if mode == "lenient" else fraction(text)


def _number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str):
        try:
            v = float(x.strip())
        except ValueError:
            return None
    else:
        return None
    return v


def decode(value: bytes | None, timestamp, mode="lenient"):
    """Returns ``(publisher, time, readings, reason)``."""
    if value is None:
        return None, None, None, "blank"
    text = value.decode("utf-8", "replace")
    if not any(ord(c) > 0x20 for c in text):
        return None, None, None, "blank"
    obj = _load(text)
    if obj is _Reject or not isinstance(obj, dict):
        return None, None, None, "malformed"
    r = obj.get("readings")
    if "readings" in obj and r is not None and not isinstance(r, list):
        return None, None, None, "malformed"
    p = obj.get("publisher")
    if isinstance(p, (dict, list)):
        return None, None, None, "malformed"
    if set(obj) - KEYS:
        return None, None, None, "unknown_field"
    if r is None:
        return None, None, None, "bad_readings"
    values = [_number(x) for x in r]
    if any(v is None or math.isnan(v) or math.isinf(v) for v in values):
        return None, None, None, "bad_readings"
    t = obj.get("time")
    if t is None:
        when = timestamp
    elif isinstance(t, bool) or not isinstance(t, (int, str)):
        return None, None, None, "bad_time"
    elif isinstance(t, int):
        when = _millis(t)
    else:
        when = parse_time_text(t, mode)
    if when is None:
        return None, None, None, "bad_time"
    if isinstance(p, bool):
        p = "true" if p else "false"
    elif p is not None and not isinstance(p, str):
        p = str(p)
    return p, when, values, None
