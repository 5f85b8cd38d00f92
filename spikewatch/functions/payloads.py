"""Decoding message payloads: JSON ``{publisher, time, readings}`` to typed columns.

The payload text is parsed once per record into a VARIANT (``try_parse_json``),
which rejects broken JSON, single quotes, bare ``NaN`` and duplicate keys, and
keeps each value's JSON type. All checks then read that one parsed value. The
parser stops after the first value, so the text is parsed as the first element of
an array whose second is the text's own digest: if anything follows the payload's
value, the digest isn't found in its place.

Decode rules, with the first reason that applies:

* ``blank``: the value is null or has no character above U+0020.
* ``malformed``: not exactly one JSON object; ``readings`` present but not an
  array; ``publisher`` an object or an array.
* ``unknown_field``: a key other than ``publisher``, ``time``, ``readings``
  (case matters).
* ``bad_readings``: ``readings`` missing or null, or an element null,
  non-numeric or non-finite. Quoted numbers are numbers. Every element is
  read as its JSON text and cast to a double, so a boolean, object or array
  element fails the cast like any other non-number.
* ``bad_time``: time text that is neither all digits (epoch milliseconds) nor
  ``yyyy-MM-dd HH:mm:ss.F`` in the chosen mode; a JSON number is epoch
  milliseconds; a missing or null time takes the record's broker timestamp.

A numeric or boolean publisher becomes its text as written; a missing one is null.

Decoding can be forgiving about a payload's form: then other members are ignored, the
three names may be in any case (but not two for one name), and time text may have the
ISO form ``yyyy-MM-ddTHH:mm:ss.FZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import times
from spikewatch.functions.binding import bind, drop_prefixed, let

KEYS = ("publisher", "time", "readings")
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

_P = "_pl_"

# Characters that no decimal number has.
_NOT_DECIMAL = r"[^0-9eE+.\x20-]"
# The digits given as publisher, as they stand in the payload.
_PUBLISHER_NUMBER = r'''(?<!\\)"(?i:publisher)"\s*:\s*(-?[0-9][0-9.eE+-]*)'''
# A time of so many digits that it isn't parsed as an integer.
_TIME_INTEGER = r'''(?<!\\)"time"\s*:\s*(-?[0-9]{19,})\s*[,}]'''


_ISO_TIME = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}\.\d+)Z\z"


def _c(name: str) -> Column:
    return F.col(_P + name)


def is_blank(text: Column) -> Column:
    """Null, or no character above U+0020."""
    return text.isNull() | ~text.rlike(r"[^\x00-\x20]")


def _in_any_case(key: str) -> Column:
    """The payload's names for ``key``."""
    return F.filter(_c("keys"), lambda x: F.lower(x) == key)


def _parsed(df: DataFrame, value: str, forgiving: bool = False) -> DataFrame:
    text = F.col(value).cast("string")
    df = bind(df, _P, text=text, digest=F.sha2(text, 256))
    whole = F.concat(F.lit("["), _c("text"), F.lit(',"'), _c("digest"), F.lit('"]'))
    df = bind(df, _P, v=F.try_parse_json(whole))
    v = _c("v")
    df = bind(
        df,
        _P,
        keys=F.map_keys(F.try_variant_get(v, "$[0]", "map<string,variant>")),
        closed=F.coalesce(F.try_variant_get(v, "$[1]", "string") == _c("digest"), F.lit(False)),
        **({"members": F.try_variant_get(v, "$[0]", "map<string,variant>")} if forgiving else {
            "pub": F.try_variant_get(v, "$[0].publisher", "variant"),
            "t": F.try_variant_get(v, "$[0].time", "variant"),
            "r": F.try_variant_get(v, "$[0].readings", "variant"),
        }),
    )
    if forgiving:
        names = {k: _in_any_case(k) for k in KEYS}
        member = {k: F.when(F.size(n) > 0, F.try_element_at(_c("members"), F.get(n, 0))) for k, n in names.items()}
        twice = F.greatest(*map(F.size, names.values())) > 1
        df = bind(df, _P, pub=member["publisher"], t=member["time"], r=member["readings"], twice=F.coalesce(twice, F.lit(False)))
    return df.drop(_P + "v", _P + "digest", _P + "members")


def _member_type(member: Column) -> Column:
    return F.when(member.isNotNull(), F.schema_of_variant(member))


def _is_null_member(member: Column) -> Column:
    return member.isNull() | F.is_variant_null(member)


def _time_text(t: Column) -> Column:
    """The time member as text when it is a string or an integer, else null."""
    kind = _member_type(t)
    number = kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when((kind == "STRING") | kind.isin(*INTEGRAL_TYPES), F.try_variant_get(t, "$", "string")).when(
        number, F.nullif(F.regexp_extract(_c("text"), _TIME_INTEGER, 1), F.lit(""))
    )


def _time_value(t: Column, mode: str, forgiving: bool = False) -> Column:
    def by_kind(kind: Column) -> Column:
        integral = times.from_epoch_millis(F.try_variant_get(t, "$", "bigint"))
        given = F.try_variant_get(t, "$", "string")
        text = times.text_time(F.regexp_replace(given, _ISO_TIME, "$1 $2") if forgiving else given, mode)
        number = times.from_epoch_millis(F.try_variant_get(t, "$", "decimal(38,3)"))
        fraction = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        return F.when(kind.isin(*INTEGRAL_TYPES), integral).when(kind == "STRING", text).when(fraction, number)

    return let(_member_type(t), by_kind)


def _publisher_text() -> Column:
    """The publisher as text; a number keeps its digits, which parsing would rewrite."""
    text = F.try_variant_get(_c("pub"), "$", "string")
    written = F.nullif(F.regexp_extract(_c("text"), _PUBLISHER_NUMBER, 1), F.lit(""))
    is_number = ~_c("pub_type").isin("STRING", "BOOLEAN", "VOID")
    return F.when(is_number, F.coalesce(written, text)).otherwise(text)


def decode_payloads(df: DataFrame, value: str = "value", timestamp: str = "timestamp", mode: str = "lenient",
                    forgiving: bool = False) -> DataFrame:
    """Adds ``publisher, time, readings, reason, payload`` decoded from the ``value`` column.

    Rows with a reason keep null ``publisher``, ``time`` and ``readings``.
    ``payload`` is the value as UTF-8 text.
    """
    if mode not in times.MODES:
        raise ValueError(f"unknown time mode {mode!r}")
    df = _parsed(df, value, forgiving)
    readings_array = F.try_variant_get(_c("r"), "$", "array<string>")
    df = bind(
        df,
        _P,
        values=F.transform(readings_array, lambda e: F.when(~e.rlike(_NOT_DECIMAL), e.try_cast("double"))),
        readings_missing=_is_null_member(_c("r")),
        readings_not_array=~_is_null_member(_c("r")) & readings_array.isNull(),
        pub_type=_member_type(_c("pub")),
        time_missing=_is_null_member(_c("t")),
        time_value=_time_value(_c("t"), mode, forgiving),
    )
    blank = is_blank(_c("text"))
    malformed = (
        _c("keys").isNull()
        | ~_c("closed")
        | _c("readings_not_array")
        | F.coalesce(_c("pub_type").startswith("OBJECT") | _c("pub_type").startswith("ARRAY"), F.lit(False))
    )
    unknown = _c("twice") if forgiving else F.exists(_c("keys"), lambda k: ~k.isin(*KEYS))
    bad_readings = _c("readings_missing") | F.exists(
        _c("values"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    bad_time = ~_c("time_missing") & _c("time_value").isNull()
    reason = (
        F.when(blank, F.lit("blank"))
        .when(malformed, F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(bad_readings, F.lit("bad_readings"))
        .when(bad_time, F.lit("bad_time"))
    )
    df = bind(df, _P, reason=reason)
    ok = _c("reason").isNull()
    out = df.select(
        "*",
        F.when(ok, _publisher_text()).alias("publisher"),
        F.when(ok, F.when(_c("time_missing"), F.col(timestamp)).otherwise(_c("time_value"))).alias("time"),
        F.when(ok, _c("values")).alias("readings"),
        _c("reason").alias("reason"),
        _c("text").alias("payload"),
    )
    return drop_prefixed(out, _P)


def time_members(df: DataFrame, value: str = "value", mode: str = "lenient") -> DataFrame:
    """Adds ``time_text`` and ``time`` for payloads that are JSON objects with a string or integer time.

    Other rows are dropped. ``time`` is null when the text does not parse in ``mode``.
    """
    df = _parsed(df, value)
    df = df.where(_c("keys").isNotNull() & _c("closed"))
    df = bind(df, _P, time_text=_time_text(_c("t")))
    df = df.where(_c("time_text").isNotNull())
    out = df.select("*", _c("time_text").alias("time_text"), _time_value(_c("t"), mode).alias("time"))
    return drop_prefixed(out, _P)
