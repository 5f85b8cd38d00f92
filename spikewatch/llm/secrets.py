"""Finding credentials in texts, weak parts included when complementary parts stand near them.

Some strings give themselves away: assignments to a secret's name, access key ids
and long hexadecimal runs. Others are only suspicious in company: an account name,
an endpoint, or a value given to something called a key. A weak part is reported
when a part that completes it to a credential starts within ``SCOPE`` characters.
The parts are met by an interval join over cells of that width: each cell
holds the first and last start of each role, so no pairs of parts are formed.

Everything is a column expression. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.binding import let
from spikewatch.llm.tables import written

#: Characters within which parts of one credential start.
SCOPE = 200

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""


class Kind(NamedTuple):
    """A kind of part: what it looks like, which group of the pattern has how many characters at least, and its role."""

    name: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool


KINDS = (
    Kind("assign", rf"(?i)(password|passwd|secret|token|api_?key){_GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 6, "secret", False),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "account", False),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, "secret", False),
    Kind("key", rf"(?i)(key|pwd|passphrase|credentials?|auth|bearer){_GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 8, "secret", True),
    Kind("account", rf"(?i)(user(?:name)?|login|account|client_?id){_GIVEN}([A-Za-z0-9@+_.-]+)", 2, 3, "account", True),
    Kind("endpoint", r"(?i)(https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftp|ssh)://([^\s\"'<>]+)", 2, 4, "endpoint", True),
)

_PART = "struct<start:int,rank:int,end:int>"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` combined from the first up to each.

    Arrays can't grow in place, so they are cut into as many pieces as each has values, and
    time stays near the number of values.
    """
    kind = "array<int>"

    def scan(piece: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            last = F.get(done, F.size(done) - 1)
            return F.concat(done, F.array(F.when(last.isNull(), x).otherwise(combine(last, x))))

        return F.aggregate(piece, F.array().cast(kind), step)

    def whole(v: Column, width: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.size(v) - 1, width), lambda i: scan(F.slice(v, i + 1, width)))
        return let(pieces, joined)

    def joined(pieces: Column) -> Column:
        ends = scan(F.transform(pieces, lambda p: F.get(p, F.size(p) - 1)))
        return let(ends, lambda e: F.flatten(F.transform(pieces, lambda p, i: after(p, F.get(e, i - 1)))))

    def after(piece: Column, before: Column) -> Column:
        return F.when(before.isNull(), piece).otherwise(F.transform(piece, lambda x: combine(before, x)))

    found = let(values.cast(kind), lambda v: whole(v, F.ceil(F.sqrt(F.size(v))).cast("int")))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast(kind))


def _found(text: Column, rank: int, kind: Kind) -> Column:
    """Leftmost matches that don't overlap, those with too short a value left out, as ``(start, rank, end)``.

    What lies between the matches gives their positions.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(g)) for g in (1, kind.group + 1))

    def place(hits: Column, values: Column, between: Column) -> Column:
        sizes = F.transform(hits, lambda h, i: F.length(h) + F.length(F.get(between, i)))
        ends = _running(sizes, lambda a, b: a + b)
        parts = F.transform(
            ends, lambda end, i: F.struct((end - F.length(F.get(hits, i))).alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        )
        return F.filter(parts, lambda _, i: F.length(F.get(values, i)) >= kind.least)

    parts = let(whole, lambda h: let(value, lambda v: let(F.split(text, kind.pattern, -1), lambda b: place(h, v, b))))
    return F.when(text.rlike(kind.pattern), parts).otherwise(F.array().cast(f"array<{_PART}>"))


def _parts(text: Column) -> Column:
    """All parts of a text in order; weak ones that overlap a strong one are left out."""
    found = F.sort_array(F.concat(*[_found(text, i, k) for i, k in enumerate(KINDS)]))
    nowhere = 2**31 - 1

    def apart(parts: Column) -> Column:
        # At equal starts, strong parts come first.
        reach = _running(F.transform(parts, lambda p: F.when(_is(p, weak=False), p["end"]).otherwise(0)), F.greatest)
        starts = F.transform(parts, lambda p: F.when(_is(p, weak=False), p["start"]).otherwise(nowhere))
        following = F.reverse(_running(F.reverse(starts), F.least))
        return let(reach, lambda r: let(following, lambda f: F.filter(parts, lambda p, i: _is(p, weak=False) | free(p, i, r, f))))

    def free(part: Column, i: Column, reach: Column, following: Column) -> Column:
        return (F.get(reach, i) <= part["start"]) & (F.get(following, i) >= part["end"])

    def mixed(parts: Column) -> Column:
        return F.exists(parts, lambda p: _is(p, weak=False)) & F.exists(parts, lambda p: _is(p, weak=True))

    return let(found, lambda parts: F.when(mixed(parts), apart(parts)).otherwise(parts))


def _is(part: Column, **want: object) -> Column:
    return part["rank"].isin([i for i, k in enumerate(KINDS) if all(getattr(k, f) == v for f, v in want.items())])


def _linked(rows: DataFrame, parts: str, key: str, scope: int) -> DataFrame:
    """``key`` and ``linked``, the weak parts that have a complement in reach, for rows that hold such parts."""
    role = F.when(_is(F.col("part"), role="secret"), "secret").otherwise("other")
    single = rows.select(key, parts).distinct().select(key, F.explode(parts).alias("part")).select(
        key, "part", role.alias("role"), F.floor(F.col("part.start") / scope).alias("cell")
    )
    cells = single.groupBy(key, "role", "cell").agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    reach = F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)]))
    weak = single.where(_is(F.col("part"), weak=True)).select(
        key, "part", F.when(F.col("role") == "secret", "other").otherwise("secret").alias("role"), reach.alias("cell")
    )
    near = (F.col("last") >= F.col("part.start") - scope) & (F.col("first") <= F.col("part.start") + scope)
    return weak.join(cells, [key, "role", "cell"]).where(near).groupBy(key).agg(F.collect_set("part").alias("linked"))


def find_secrets(
    docs: DataFrame, into: str = "secret_spans", scope: int = SCOPE, columns: list[str] | None = None
) -> DataFrame:
    """``docs`` with the array ``into`` of ``(kind, start, end)``, by start and then by order of :data:`KINDS`.

    ``columns`` names those of ``docs`` to return (default: all). Texts are searched once;
    what is found is stored before weak parts are linked.

    A column named ``into`` is replaced. Null and empty texts hold nothing; repeated
    rows give the same spans each; an empty table stays empty.
    """
    columns = [c for c in columns or docs.columns if c.lower() != into.lower()]
    parts, key = f"{into}__parts", f"{into}__key"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = written(docs.select(*columns, _parts(text).alias(parts)), "secrets")
    has_weak = F.exists(parts, lambda p: _is(p, weak=True))
    # Which weak parts count follows from the parts alone, so texts with equal parts are joined once.
    suspicious = found.where(has_weak).withColumn(key, F.md5(F.col(parts).cast("string")))
    links = _linked(suspicious.select(key, parts), parts, key, scope)
    kept = F.filter(parts, lambda p: _is(p, weak=False) | F.coalesce(F.array_contains("linked", p), F.lit(False)))
    joined = suspicious.join(links, key, "left").select(*columns, kept.alias(parts))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    spans = F.transform(parts, lambda p: F.struct(F.get(names, p["rank"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.where(~has_weak).select(*columns, parts).unionByName(joined).select(*columns, spans.alias(into))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""

    def step(state: Column, s: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], before, F.lit(mark)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row: how many strong parts of each kind, a digest of their places, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = [k.name for k in KINDS if not k.weak]
    return find_secrets(docs, "spans", columns=["doc_id"]).select(
        "doc_id",
        *[count(k) for k in strong],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(strong))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
