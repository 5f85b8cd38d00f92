"""Per-message statistics as native Spark column expressions.

Every statistic is computed inside one message's ``readings`` array with
higher-order functions (``array_sort``, ``aggregate``, ``transform``,
``filter``), so the work stays in the JVM, needs no ``explode`` and no shuffle,
and runs unchanged on batch and streaming DataFrames.

Formulas, for readings ``r`` of length ``n`` and ``s`` the sorted array:

* median: ``s[(n-1) div 2] + 0.5 * (s[n div 2] - s[(n-1) div 2])``
* mean: ``m0 + sum(x - m0) / n`` with ``m0 = sum(x) / n`` (a corrected
  two-pass mean, which matches the last digit of a streaming sum)
* sd: ``sqrt((sum(d^2) - sum(d)^2 / n) / (n - 1))`` with ``d = x - mean``
  (the corrected two-pass variance), 0 for one reading
* MAD: the median of ``|x - median|``, with no scale constant
* score: ``|x - median| / MAD``; when MAD is 0 it is +Infinity off the median
  and NaN on it.

Empty arrays give NaN statistics. Spark runs with ANSI mode on, which makes a
division by zero fail, so every division is guarded by an explicit branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def nan() -> Column:
    return F.lit(float("nan"))


def inf() -> Column:
    return F.lit(float("inf"))


def sorted_median(sorted_values: Column, n: Column) -> Column:
    """Exact median of an already sorted array of length ``n``; NaN when empty."""
    lo = F.get(sorted_values, ((n - 1) / 2).cast("int"))
    hi = F.get(sorted_values, (n / 2).cast("int"))
    return F.when(n == 0, nan()).otherwise(lo + F.lit(0.5) * (hi - lo))


def median_of(values: Column) -> Column:
    """Exact median of an array column (midpoint of the middle pair when even).

    The sorted array is bound to a lambda variable so that it is sorted once,
    although the formula reads it twice.
    """
    return F.get(
        F.transform(F.array(F.sort_array(values)), lambda s: sorted_median(s, F.size(s))),
        0,
    )


def array_sum(values: Column, shift: Column | None = None) -> Column:
    """Sum of ``x - shift`` over the array, in input order."""
    if shift is None:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - shift))


def guarded_div(num: Column, den: Column) -> Column:
    """``num / den``, NaN when ``den`` is 0 (ANSI mode would raise instead)."""
    return F.when(den == 0, nan()).otherwise(num / den)


def raw_mean(values: Column, n: Column) -> Column:
    """First-pass mean ``sum(x) / n``."""
    return guarded_div(array_sum(values), n)


def corrected_mean(values: Column, n: Column, m0: Column) -> Column:
    """Second pass: ``m0 + sum(x - m0) / n``."""
    return F.when(n == 0, nan()).otherwise(m0 + array_sum(values, m0) / n)


def sample_sd(values: Column, n: Column, mean: Column) -> Column:
    """Sample standard deviation around ``mean``; 0 for one reading, NaN for none."""
    def finish(acc: Column) -> Column:
        var = (acc["sq"] - acc["lin"] * acc["lin"] / n) / (n - 1)
        return F.sqrt(F.greatest(var, F.lit(0.0)))

    sd = F.aggregate(
        values,
        F.struct(F.lit(0.0).alias("sq"), F.lit(0.0).alias("lin")),
        lambda acc, x: F.struct(
            (acc["sq"] + (x - mean) * (x - mean)).alias("sq"),
            (acc["lin"] + (x - mean)).alias("lin"),
        ),
        finish,
    )
    return F.when(n == 0, nan()).when(n == 1, F.lit(0.0)).otherwise(sd)


def abs_deviations(values: Column, median: Column) -> Column:
    """``|x - median|`` for every reading, in input order."""
    return F.transform(values, lambda x: F.abs(x - median))


def mad_score(x: Column, median: Column, mad: Column) -> Column:
    """Distance of one reading from the median, in MADs.

    When MAD is 0 the score is +Infinity off the median and NaN on it, which is
    what a floating-point ``d / 0`` gives.
    """
    d = F.abs(x - median)
    return (
        F.when(F.isnan(d), nan())
        .when(mad == 0, F.when(d == 0, nan()).otherwise(inf()))
        .otherwise(d / mad)
    )


def is_flagged(score: Column, threshold: float | Column) -> Column:
    """Strict ``score > threshold``; a NaN score is never flagged.

    Spark orders NaN above every number, so the NaN test is explicit.
    """
    return (score > threshold) & ~F.isnan(score)


def is_outlier(x: Column, median: Column, mad: Column, threshold: float | Column) -> Column:
    """``mad_score(x) > threshold`` without building the score: off the median when MAD is 0."""
    d = F.abs(x - median)
    return (
        F.when(F.isnan(d), F.lit(False))
        .when(mad == 0, d != 0)
        .otherwise(is_flagged(d / mad, threshold))
    )


def flagged_readings(values: Column, median: Column, mad: Column, threshold) -> Column:
    """The readings whose MAD score exceeds ``threshold``, in input order, repeats kept."""
    return F.filter(values, lambda x: is_outlier(x, median, mad, threshold))


def mad_scores_of(values: Column, median: Column, mad: Column) -> Column:
    """One score per reading, in input order."""
    return F.transform(values, lambda x: mad_score(x, median, mad))
