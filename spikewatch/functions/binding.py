"""Binding intermediate values so that Catalyst computes them once per row.

Catalyst substitutes a projected alias into every expression that reads it,
including lambda bodies and pushed-down filters, so an expensive value (a sort,
a JSON parse) read in several places would be recomputed in each. Values
emitted by a generator are never substituted. :func:`bind` adds columns through
``inline(array(struct(...)))``, a one-row generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, prefix: str, **exprs: Column) -> DataFrame:
    """Adds ``prefix + name`` columns, each evaluated once per input row."""
    fields = [e.alias(prefix + name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    A lambda variable is never substituted by Catalyst, so a value that the body
    reads many times (a split, a parsed text) is computed once per row, inside
    any expression, in batch or in a stream.
    """
    return F.get(F.transform(F.array(value), body), 0)


def drop_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
