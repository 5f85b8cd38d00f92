"""Quality rules over whole texts, as a cascade that stops at the first rule a document breaks.

Rules differ in what they cost and in how many documents they reject. Both are
measured on a small random sample, and the rules run in order of rejections per
second, so most bad documents never reach the costly ones. The order changes the
time a run takes, not which documents are kept. Everything is a column expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.binding import let

#: A word is a run of characters other than U+0020 and U+0009 to U+000D.
_BLANK_RUN = "[\\x20\\x09-\\x0D]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 500


class Rule(NamedTuple):
    """A named reason to reject a document."""

    name: str
    rejects: Column


def whole(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(whole(text), _BLANK_RUN), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points outside blanks."""
    return F.length(F.regexp_replace(whole(text), _BLANK_RUN, "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters of ``#*$%&|<>``."""
    return F.length(F.regexp_replace(whole(text), "[^#*$%&|<>]+", "")).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(whole(text), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(text: Column) -> Column:
    return let(words(text), _repeated)


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def _repeated(found: Column) -> Column:
    """Words in windows of three that occur twice or more among the words ``found``, the first time included.

    Hash and position of a window share one long integer, so a primitive sort brings
    equal windows together. Only windows that agree in hash are then compared by their words.
    """

    def covered(starts: Column) -> Column:
        """Words under the windows with these sorted starts."""
        steps = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def alike(packed: Column, n: Column) -> Column:
        """Starts of the windows that have a neighbour with the same hash in the sorted order."""

        def same(x: Column, i: Column) -> Column:
            return let(
                _div(x, n),
                lambda key: (_div(F.get(packed, i - 1), n).eqNullSafe(key)) | (_div(F.get(packed, i + 1), n).eqNullSafe(key)),
            )

        return F.transform(F.filter(packed, same), lambda x: (x % n).cast("int"))

    def equal(starts: Column) -> Column:
        """Those of ``starts`` whose three words stand at another of them too, sorted."""

        def window(start: Column) -> Column:
            three = F.array(*[F.get(found, start + k) for k in range(3)])
            return F.struct(three.alias("three"), start.alias("start"))

        def same(x: Column, i: Column, windows: Column) -> Column:
            near = [F.get(windows, i + step)["three"].eqNullSafe(x["three"]) for step in (-1, 1)]
            return near[0] | near[1]

        windows = F.sort_array(F.transform(starts, window))
        kept = let(windows, lambda w: F.filter(w, lambda x, i: same(x, i, w)))
        return F.sort_array(F.transform(kept, lambda x: x["start"]))

    def count(hashes: Column) -> Column:
        n = F.size(hashes).cast("long")
        limit = _div(F.lit(2**63 - 1), n) - 1

        def window(i: Column) -> Column:
            return F.pmod(_hash(*[F.get(hashes, i + k) for k in range(3)]), limit) * n + i

        packed = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), window))
        total = let(packed, lambda p: let(equal(alike(p, n)), covered))
        return F.when(n >= 4, total).otherwise(F.lit(0).cast("long"))

    return let(F.transform(found, lambda w: F.xxhash64(w)), count)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def default_rules(text: Column, measured: bool = False) -> list[Rule]:
    """Too few words, repeated phrases, many symbols, words of odd length, repeated lines, few letters, shouting.

    ``measured`` rules read the columns of :func:`measure_documents` in place of the text where they can.
    """

    def value(measure: Callable[[Column], Column]) -> Column:
        return F.col(measure.__name__) if measured else measure(text)

    full, n, chars = whole(text), value(n_words), value(word_chars)
    letters = F.length(F.regexp_replace(full, "\\P{L}+", ""))
    capitals = F.length(F.regexp_replace(full, "\\P{Lu}+", ""))
    return [
        Rule("too_short", n < MIN_WORDS),
        Rule("repetitive", 100 * value(n_repeat_words) > MAX_REPEATED_PERCENT * n),
        Rule("symbols", 10 * value(n_symbols) > n),
        Rule("word_length", (chars > 15 * n) | (chars < 2 * n)),
        Rule("repeated_lines", 10 * value(n_dup_lines) > 3 * F.size(F.split(full, "\n"))),
        Rule("few_letters", 2 * letters < chars),
        Rule("shouting", 2 * capitals > letters),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, measured on about ``sample_rows`` random rows (ties: as given)."""
    share = min(1.0, 2 * sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed=1).limit(sample_rows).cache()
    total = sample.count()

    def seconds(value: Column) -> tuple[float, int]:
        start = time.perf_counter()
        hits = sample.select(F.count_if(value)).first()[0]
        return time.perf_counter() - start, hits

    seconds(F.lit(True))
    fixed, _ = seconds(F.col("text").isNull())
    yields = []
    for i, rule in enumerate(rules):
        spent, hits = seconds(rule.rejects)
        yields.append((-hits / max(total, 1) / max(spent - fixed, 1e-3), i))
    sample.unpersist()
    return [rules[i] for _, i in sorted(yields)]


def broken_rule(rules: list[Rule]) -> Column:
    """The first of ``rules`` that a document breaks, or null; later ones aren't evaluated."""
    return F.coalesce(*[F.when(r.rejects, F.lit(r.name)) for r in rules])


def keep_good(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns.

    Null and empty texts have no words and go. Repeated rows are judged alike; an
    empty table stays empty.
    """
    rules = rules or default_rules(F.col("text"))
    return docs.where(broken_rule(order_rules(docs, rules)).isNull())


def measure_documents(docs: DataFrame) -> DataFrame:
    """Every row's word statistics and verdict.

    ``base_failed`` tells whether a text is too short or repetitive, ``kept`` whether
    it breaks no rule at all. Null texts have no words; other columns are ignored.
    """
    text = F.col("text")
    base = {"too_short", "repetitive"}
    order = [r.name for r in order_rules(docs, [r for r in default_rules(text) if r.name not in base])]
    others = sorted((r for r in default_rules(text, measured=True) if r.name in order), key=lambda r: order.index(r.name))
    measures = let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            word_chars(text).alias("word_chars"),
            n_symbols(text).alias("n_symbols"),
            n_dup_lines(text).alias("n_dup_lines"),
            _repeated(found).alias("n_repeat_words"),
        ),
    )
    measured = docs.select("doc_id", text, F.inline(F.array(measures)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(broken_rule(others).isNull()).alias("kept"),
    )
