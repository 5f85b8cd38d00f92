"""Per-message enrichment: statistics, MAD scores and outlier lists.

All operators here are narrow: one row in, one row out, no shuffle, no Python.
Intermediate values (median, mean, MAD) are bound once per row through a
one-element ``inline`` generator. Catalyst never substitutes a generator's
output into later expressions, so a median used inside a per-reading lambda is
computed once per message rather than once per reading, and a filter on the
outlier list does not copy the sorts into the filter condition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import stats as S
from spikewatch.schemas import MAD_METHOD, MAD_THRESHOLD

_PREFIX = "_sw_"


def _bind(df: DataFrame, **exprs: Column) -> DataFrame:
    """Adds each expression as a column that Catalyst evaluates once per row."""
    fields = [e.alias(_PREFIX + name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _c(name: str) -> Column:
    return F.col(_PREFIX + name)


def _drop_bound(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_PREFIX)])


def _with_center(df: DataFrame, readings: str) -> DataFrame:
    """Binds ``n``, the first-pass mean ``m0`` and the median."""
    r = F.col(readings)
    n = F.size(r)
    return _bind(df, n=n, m0=S.raw_mean(r, n), median=S.median_of(r))


def _with_spread(df: DataFrame, readings: str) -> DataFrame:
    """After :func:`_with_center`: binds the corrected mean and the MAD."""
    r = F.col(readings)
    return _bind(
        df,
        mean=S.corrected_mean(r, _c("n"), _c("m0")),
        mad=S.median_of(S.abs_deviations(r, _c("median"))),
    )


def _stats_struct(readings: str) -> Column:
    r = F.col(readings)
    return F.struct(
        _c("median").alias("median"),
        _c("mean").alias("mean"),
        S.sample_sd(r, _c("n"), _c("mean")).alias("sd"),
    )


@dataclass(frozen=True)
class Detector:
    """A named outlier detector.

    ``flag`` maps ``(readings, median, mad)`` columns to the array of flagged
    readings. The service's detectors are all MAD rules with a threshold; a
    user may supply any other column function, including a pandas UDF.
    """

    method: str
    flag: Callable[[Column, Column, Column], Column]


def mad_detector(method: str = MAD_METHOD, threshold: float = MAD_THRESHOLD) -> Detector:
    """The median-absolute-deviation rule ``|x - median| / MAD > threshold``."""
    t = float(threshold)
    return Detector(method, lambda r, median, mad: S.flagged_readings(r, median, mad, t))


DEFAULT_DETECTORS = (mad_detector(),)


def detector_list(config: DataFrame) -> Column:
    """A ``(position, method, threshold)`` table as one ordered array, the same on every row."""
    entry = F.struct("position", "method", F.col("threshold").cast("double").alias("threshold"))
    return config.agg(F.sort_array(F.collect_list(entry))).scalar()


def _outliers(readings: str, detectors: Sequence[Detector]) -> Column:
    r = F.col(readings)
    entries = [
        F.struct(F.lit(d.method).alias("detectionMethod"), d.flag(r, _c("median"), _c("mad")).alias("readings"))
        for d in detectors
    ]
    return F.array(*entries)


def readings_median(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``median``, the exact median of each message's readings (NaN when empty)."""
    return df.withColumn("median", S.median_of(F.col(readings)))


def readings_mean(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``mean``, the arithmetic mean of each message's readings (NaN when empty)."""
    r = F.col(readings)
    out = _bind(df, n=F.size(r), m0=S.raw_mean(r, F.size(r)))
    return _drop_bound(out.withColumn("mean", S.corrected_mean(r, _c("n"), _c("m0"))))


def readings_stddev(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``sd``, the sample standard deviation (0 for one reading, NaN for none)."""
    r = F.col(readings)
    out = _bind(df, n=F.size(r), m0=S.raw_mean(r, F.size(r)))
    out = _bind(out, mean=S.corrected_mean(r, _c("n"), _c("m0")))
    return _drop_bound(out.withColumn("sd", S.sample_sd(r, _c("n"), _c("mean"))))


def readings_stats(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``stats``: the record of median, mean and sample standard deviation."""
    r = F.col(readings)
    out = _with_center(df, readings)
    out = _bind(out, mean=S.corrected_mean(r, _c("n"), _c("m0")))
    return _drop_bound(out.withColumn("stats", _stats_struct(readings)))


def readings_mad(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``mad``, the unscaled median absolute deviation from the median."""
    r = F.col(readings)
    out = _bind(df, median=S.median_of(r))
    out = out.withColumn("mad", S.median_of(S.abs_deviations(r, _c("median"))))
    return _drop_bound(out)


def _with_median_and_mad(df: DataFrame, readings: str) -> DataFrame:
    r = F.col(readings)
    out = _bind(df, median=S.median_of(r))
    return _bind(out, mad=S.median_of(S.abs_deviations(r, _c("median"))))


def mad_scores(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``scores``: each reading's distance from the median in MADs, in input order."""
    out = _with_median_and_mad(df, readings)
    out = out.withColumn("scores", S.mad_scores_of(F.col(readings), _c("median"), _c("mad")))
    return _drop_bound(out)


def mad_outliers(
    df: DataFrame, threshold: float = MAD_THRESHOLD, method: str = MAD_METHOD, readings: str = "readings"
) -> DataFrame:
    """Adds ``outlier``, one detector entry listing readings scoring above ``threshold``."""
    out = _with_median_and_mad(df, readings)
    d = mad_detector(method, threshold)
    entry = F.struct(
        F.lit(d.method).alias("detectionMethod"),
        d.flag(F.col(readings), _c("median"), _c("mad")).alias("readings"),
    )
    return _drop_bound(out.withColumn("outlier", entry))


def apply_detectors(
    df: DataFrame, detectors: Sequence[Detector] = DEFAULT_DETECTORS, readings: str = "readings"
) -> DataFrame:
    """Adds ``outliers``: one entry per detector, in list order, even when nothing is flagged."""
    out = _with_median_and_mad(df, readings)
    return _drop_bound(out.withColumn("outliers", _outliers(readings, detectors)))


def apply_detector_table(df: DataFrame, config: DataFrame, readings: str = "readings") -> DataFrame:
    """Adds ``outliers``: one entry for each MAD detector of a configuration table, however many it lists."""
    out = _bind(_with_median_and_mad(df, readings), detectors=detector_list(config))

    def entry(d: Column) -> Column:
        flagged = S.flagged_readings(F.col(readings), _c("median"), _c("mad"), d["threshold"])
        return F.struct(d["method"].alias("detectionMethod"), flagged.alias("readings"))

    return _drop_bound(out.withColumn("outliers", F.transform(_c("detectors"), entry)))


def detector_agreement(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Per message, the groups of configured detectors that flag exactly the same readings.

    Each row has the group's ``positions`` and ``methods`` in the configured order, and
    the 0-based places in ``readings`` that they flag. Groups form within the row;
    nothing is shuffled.
    """
    out = _bind(_with_median_and_mad(messages, "readings"), detectors=detector_list(config))
    outlying = F.transform(
        "readings", lambda x, i: F.struct(i.alias("place"), S.mad_score(x, _c("median"), _c("mad")).alias("score"))
    )

    def flags(d: Column) -> Column:
        over = F.filter(_c("scores"), lambda s: S.is_flagged(s["score"], d["threshold"]))
        return F.struct(d["position"].alias("position"), d["method"].alias("method"), over["place"].alias("flagged"))

    out = _bind(out, scores=outlying)
    out = _bind(out, flags=F.transform(_c("detectors"), flags))

    def group(flagged: Column) -> Column:
        own = F.filter(_c("flags"), lambda f: f["flagged"] == flagged)
        return F.struct(
            F.get(own, 0)["position"].alias("first_position"),
            own["position"].alias("positions"),
            own["method"].alias("methods"),
            flagged.alias("flagged"),
        )

    return out.select("message_id", F.inline(F.transform(F.array_distinct(_c("flags")["flagged"]), group)))


def enrich_messages(
    df: DataFrame, detectors: Sequence[Detector] = DEFAULT_DETECTORS, readings: str = "readings"
) -> DataFrame:
    """The core transform: keeps every input column and adds ``outliers`` and ``stats``.

    One row in, one row out; messages with empty readings keep NaN statistics
    and an empty outlier list per detector.
    """
    out = _with_spread(_with_center(df, readings), readings)
    out = out.withColumn("outliers", _outliers(readings, detectors)).withColumn("stats", _stats_struct(readings))
    return _drop_bound(out)


def first_entry(outliers: Column, method: str = MAD_METHOD) -> Column:
    """The first detector entry named ``method``, or null."""
    return F.get(F.filter(outliers, lambda o: o["detectionMethod"] == F.lit(method)), 0)


def messages_with_outliers(df: DataFrame, readings: str = "readings") -> DataFrame:
    """Enriched messages in which the MAD rule flags at least one reading."""
    return enrich_messages(df, readings=readings).where(F.size(F.col("outliers")[0]["readings"]) > 0)


def outlier_readings_flat(df: DataFrame, readings: str = "readings", threshold: float = MAD_THRESHOLD) -> DataFrame:
    """One row per flagged reading with its 0-based ``position``, ``reading`` and ``score``.

    The readings are exploded with their positions only after the per-message
    median and MAD are bound, so each message is sorted twice at most.
    """
    out = _with_median_and_mad(df, readings)
    out = out.select(
        *[c for c in df.columns if c != readings],
        _c("median").alias("_m"),
        _c("mad").alias("_d"),
        F.posexplode(F.col(readings)).alias("position", "reading"),
    )
    out = out.withColumn("score", S.mad_score(F.col("reading"), F.col("_m"), F.col("_d")))
    return out.where(S.is_flagged(F.col("score"), threshold)).drop("_m", "_d")


def stored_results_with_outliers(results: DataFrame, method: str = MAD_METHOD) -> DataFrame:
    """Stored rows whose first ``method`` entry lists at least one reading, as stored.

    Adds ``flagged``, the number of readings in that entry.
    """
    entry = first_entry(F.col("outliers"), method)
    return results.withColumn("flagged", F.size(entry["readings"])).where(F.col("flagged") > 0)


def repair_stored_results(results: DataFrame) -> DataFrame:
    """Stored rows with ``stats`` and ``outliers`` replaced by what the current detector gives for their readings.

    Rows whose readings are null, or hold a null, NaN or infinite element, stay as they are.
    """
    finite = F.forall("readings", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < S.inf()))
    usable = F.when(F.coalesce(finite, F.lit(False)), F.col("readings"))
    rows = results.withColumnsRenamed({"stats": "_old_stats", "outliers": "_old_outliers"})
    rows = _bind(rows, usable=usable)
    rows = rows.withColumn("_usable", F.coalesce(_c("usable"), F.array().cast("array<double>")))
    rows = rows.withColumn("_repaired", _c("usable").isNotNull())
    fresh = enrich_messages(rows, readings="_usable")
    new = {c: F.when(F.col("_repaired"), F.col(c)).otherwise(F.col(f"_old_{c}")) for c in ("stats", "outliers")}
    return fresh.withColumns(new).select(*results.columns)


def _close(stored: Column, fresh: Column, rel: float = 1e-9) -> Column:
    """Equal within ``rel`` relative error; NaN equals NaN; a null stored value is not equal."""
    both_nan = F.isnan(stored) & F.isnan(fresh)
    diff = F.abs(stored - fresh) <= F.lit(rel) * F.greatest(F.abs(stored), F.abs(fresh))
    exact = stored == fresh
    ok = F.when(stored.isNull(), F.lit(False)).when(both_nan, F.lit(True)).when(
        F.isnan(stored) | F.isnan(fresh), F.lit(False)
    ).otherwise(exact | diff)
    return F.coalesce(ok, F.lit(False))


def recheck_stored_results(results: DataFrame, method: str = MAD_METHOD) -> DataFrame:
    """Recomputes statistics and the MAD outlier list of every stored row with readings.

    Reports the recomputed median, mean and sd and whether each stored value
    agrees (within 1e-9 relative) and whether the first stored ``method`` entry
    equals the recomputed list exactly.
    """
    rows = results.where(F.col("readings").isNotNull())
    fresh = enrich_messages(rows.select("id", "readings", F.col("stats").alias("_stored_stats"),
                                        F.col("outliers").alias("_stored_outliers")))
    stored_entry = first_entry(F.col("_stored_outliers"), method)
    return fresh.select(
        "id",
        F.col("stats.median").alias("median"),
        F.col("stats.mean").alias("mean"),
        F.col("stats.sd").alias("sd"),
        _close(F.col("_stored_stats.median"), F.col("stats.median")).alias("median_ok"),
        _close(F.col("_stored_stats.mean"), F.col("stats.mean")).alias("mean_ok"),
        _close(F.col("_stored_stats.sd"), F.col("stats.sd")).alias("sd_ok"),
        F.coalesce(stored_entry["readings"] == F.col("outliers")[0]["readings"], F.lit(False)).alias("outliers_ok"),
    )
