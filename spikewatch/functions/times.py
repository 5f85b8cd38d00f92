"""Message times: parsing the service's text formats and writing UTC text.

Every result is computed from epoch arithmetic, never through the session time
zone, so the same text gives the same instant on every cluster.

Two readings of ``yyyy-MM-dd HH:mm:ss.F`` are offered:

* ``lenient`` (what the service has always done): the digits after the dot are
  a whole number of milliseconds (``.3`` is 3 ms, ``.300925`` is 300.925 s) and
  every field out of range carries upward (month 13 is January of the next
  year, day 32 and hour 25 roll forward).
* ``fraction``: the digits are a decimal fraction of a second (one to six
  digits, kept to the microsecond) and an out-of-range field makes the text
  invalid.

In both, text made only of digits is epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.functions.binding import let

LENIENT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d+\z"
FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}\z"
DIGITS_PATTERN = r"^\d+\z"

# A timestamp holds microseconds since the epoch in 64 bits.
_TIMESTAMP_MILLIS = (2**63 - 1) // 1000

MODES = ("lenient", "fraction")


def from_epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp; null for what no timestamp can hold.

    Instants after the year 9999 are timestamps, though Python's ``datetime`` can't hold
    them; collect them as ``unix_micros``.
    """
    fits = millis.between(F.lit(-_TIMESTAMP_MILLIS), F.lit(_TIMESTAMP_MILLIS))
    return F.when(fits, F.timestamp_micros((millis * 1000).cast("long")))


def _with_fields(text: Column, pattern: str, body) -> Column:
    """``body(fields)`` for text matching ``pattern``, the seven numeric fields split once; else null.

    Fields: year, month, day, hour, minute, second (as longs) and the fraction
    digits (as text).
    """

    def on_parts(parts: Column) -> Column:
        nums = [F.get(parts, i).try_cast("long") for i in range(6)]
        return body(*nums, F.get(parts, 6))

    split = F.when(text.rlike(pattern), F.split(text, r"[-: .]"))
    return let(split, lambda parts: F.when(parts.isNotNull(), on_parts(parts)))


def _lenient_fields(y, mo, d, h, mi, s, frac) -> Column:
    year = y.cast("int")
    day0 = F.unix_date(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), (mo - 1).cast("int")))
    ms = F.try_add(
        F.try_add(
            F.try_multiply(F.try_add(day0.cast("long"), d - 1), F.lit(86400000)),
            h * 3600000 + mi * 60000 + s * 1000,
        ),
        frac.try_cast("long"),
    )
    return F.when(year.between(1, 9999), from_epoch_millis(ms))


def _fraction_fields(y, mo, d, h, mi, s, frac) -> Column:
    year, month, day = y.cast("int"), mo.cast("int"), d.cast("int")
    shape = year.between(1, 9999) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    fields_ok = day.between(1, days_in_month) & (h <= 23) & (mi <= 59) & (s <= 59)
    micros = (
        F.unix_date(F.make_date(year, month, day)).cast("long") * 86400000000
        + h * 3600000000
        + mi * 60000000
        + s * 1000000
        + F.rpad(frac, 6, "0").try_cast("long")
    )
    return F.when(shape, F.when(fields_ok, F.timestamp_micros(micros)))


def lenient_time(text: Column) -> Column:
    """Reads ``yyyy-MM-dd HH:mm:ss.F`` with millisecond digits and carrying fields."""
    return _with_fields(text, LENIENT_PATTERN, _lenient_fields)


def fraction_time(text: Column) -> Column:
    """Reads ``yyyy-MM-dd HH:mm:ss.F`` with a decimal fraction; null for impossible dates."""
    return _with_fields(text, FRACTION_PATTERN, _fraction_fields)


def text_time(text: Column, mode: str = "lenient") -> Column:
    """Parses time text: all digits are epoch milliseconds, else the ``mode`` format."""
    if mode not in MODES:
        raise ValueError(f"unknown time mode {mode!r}; expected one of {MODES}")
    reader = lenient_time if mode == "lenient" else fraction_time

    def parse(t: Column) -> Column:
        return F.when(t.rlike(DIGITS_PATTERN), from_epoch_millis(t.try_cast("long"))).otherwise(reader(t))

    return let(text, parse)


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_text(ts: Column, iso: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC (``yyyy-MM-ddTHH:mm:ss.SSSZ`` when ``iso``).

    Milliseconds are truncated from the instant. Works from the epoch value,
    so the session time zone does not matter.
    """
    micros = F.unix_micros(ts)
    millis = F.floor(micros / F.lit(1000)).cast("long")
    return millis_utc_text(millis, iso)


def millis_utc_text(millis: Column, iso: bool = False) -> Column:
    """Formats epoch milliseconds as UTC text (see :func:`utc_text`)."""

    def fmt(ms: Column) -> Column:
        day = F.floor(ms / F.lit(86400000)).cast("long")
        return let(ms - day * 86400000, lambda of_day: _text(day, of_day))

    def _text(day: Column, of_day: Column) -> Column:
        date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
        clock = F.concat(
            _two(F.floor(of_day / 3600000)),
            F.lit(":"),
            _two(F.floor(of_day / 60000) % 60),
            F.lit(":"),
            _two(F.floor(of_day / 1000) % 60),
            F.lit("."),
            F.lpad((of_day % 1000).cast("string"), 3, "0"),
        )
        return F.concat(date_text, F.lit("T" if iso else " "), clock, F.lit("Z" if iso else ""))

    return let(millis, fmt)


def rounded_millis(ts: Column) -> Column:
    """Epoch milliseconds of ``ts`` rounded to the nearest millisecond (half up), carry applied."""
    return F.floor((F.unix_micros(ts) + 500) / F.lit(1000)).cast("long")
