"""Reports over the result collection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions import stats as S
from spikewatch.operators.enrich import first_entry, mad_outliers, mad_scores, readings_median
from spikewatch.operators.listing import with_places
from spikewatch.schemas import MAD_METHOD, MAD_THRESHOLD


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def publisher_outlier_rates(results: DataFrame, method: str = MAD_METHOD) -> DataFrame:
    """Per publisher and UTC day: messages, readings, flagged readings and the flagged share.

    Flagged readings are those of each row's first ``method`` entry, as stored.
    Null publishers and null times form groups of their own. One aggregation
    whose partial step runs before the shuffle, so a busy publisher costs one
    row per task.
    """
    flagged = F.coalesce(F.size(first_entry(F.col("outliers"), method)["readings"]), F.lit(0))
    readings = F.coalesce(F.size("readings"), F.lit(0))
    daily = results.groupBy("publisher", utc_day(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(readings).cast("long").alias("readings"),
        F.sum(F.when(flagged > 0, flagged).otherwise(0)).cast("long").alias("flagged"),
    )
    share = F.when(F.col("readings") > 0, F.col("flagged") / F.col("readings"))
    return daily.withColumn("flagged_share", share)


# Lag buckets of message time behind broker time, as (label, upper bound in seconds).
LAG_BUCKETS = [("ahead", 0), ("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400)]
LAG_OVER = "over_1d"


def message_lag_report(valid: DataFrame) -> DataFrame:
    """Per topic and lag bucket: valid messages and their largest lag in seconds.

    Input: decoded valid records with their broker ``timestamp`` and message ``time``.

    Lag is broker time minus message time. ``ahead`` counts messages stamped
    after their record reached the broker; the other buckets are upper bounds
    (strictly below one minute, one hour, one day) and ``over_1d`` the rest.
    """
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1000000.0)
    bucket = F.when(lag < 0, F.lit(LAG_BUCKETS[0][0]))
    for label, bound in LAG_BUCKETS[1:]:
        bucket = bucket.when(lag < bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(LAG_OVER))
    return valid.groupBy("topic", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(lag).alias("max_lag_s")
    )


def payload_retry_counts(records: DataFrame) -> DataFrame:
    """Per topic: records, distinct payloads, and records whose payload also landed at another offset.

    Producer retries land the same payload at several offsets; each offset is a
    separate record. A null value is a record without a payload. Records are counted once per ``(topic, partition, offset)``.
    Two aggregations, each with a partial step before its shuffle: payload
    copies are counted per ``(topic, payload)``, then summed per topic.
    """
    per_payload = records.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("_n"))
    retried = (F.col("_n") > 1) & F.col("value").isNotNull()
    return per_payload.groupBy("topic").agg(
        F.sum("_n").alias("records"),
        F.count("value").alias("distinct_payloads"),
        F.sum(F.when(retried, F.col("_n")).otherwise(F.lit(0))).alias("retried_records"),
    )


def outlier_bursts(messages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per publisher and UTC hour: readings, flagged readings, their share, and whether a burst is on or starts.

    A burst is a share above ``threshold``; it starts if the publisher's previous hour
    with messages had none. Rows are added up by hour before anything is ordered.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("time") / F.lit(3600000000)).cast("long") * 3600000000)
    hourly = mad_outliers(messages).groupBy("publisher", hour.alias("hour")).agg(
        F.sum(F.size("readings")).alias("readings"), F.sum(F.size(F.col("outlier")["readings"])).alias("flagged")
    )
    share = F.when(F.col("readings") > 0, F.col("flagged") / F.col("readings"))
    before = F.lag("burst").over(Window.partitionBy("publisher").orderBy("hour"))
    rated = hourly.withColumn("share", share).withColumn("burst", F.coalesce(F.col("share") > threshold, F.lit(False)))
    return rated.withColumn("started", F.col("burst") & ~F.coalesce(before, F.lit(False)))


def group_values(rows: DataFrame, groups: list[str], value: str, place: Callable[[Column], Column], name: str) -> DataFrame:
    """``groups`` and, as ``name``, the values at certain places of each group's sorted ``value`` column, as an array.

    ``place`` gives the 0-based places from the number of the group's values; nulls have
    none. Values are sorted over all tasks, so no group has to fit one.
    """
    known = rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_value"))
    sizes = known.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(F.count("*").alias("_n"))
    placed = with_places(known, [F.col("_value").asc()], "_place", groups)
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups])
    found = placed.join(sizes, same).where(F.array_contains(place(F.col("_n")), F.col("_place")))
    return found.groupBy(*groups).agg(F.sort_array(F.collect_list("_value")).alias(name))


def group_medians(rows: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """``groups`` and ``name``, the exact median of each group's ``value`` column, nulls aside."""

    def middle(n: Column) -> Column:
        return F.array(F.floor((n - 1) / 2), F.floor(n / 2)).cast("array<long>")

    low, high = F.get(name, F.lit(0)), F.get(name, F.size(name) - 1)
    return group_values(rows, groups, value, middle, name).withColumn(name, low + 0.5 * (high - low))


def _on_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``groups``, in which null equals null."""
    named = right.withColumnsRenamed({g: f"_of_{g}" for g in groups})
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups])
    return left.join(named, same, how).drop(*[f"_of_{g}" for g in groups])


def publisher_daily_stats(messages: DataFrame) -> DataFrame:
    """Per publisher and UTC day: messages, readings, and ``level``, the exact median of the messages' medians.

    Messages without readings count, but have no median.
    """
    median = F.when(F.size("readings") > 0, F.col("median"))
    rows = readings_median(messages).select("publisher", utc_day(F.col("time")).alias("day"), F.size("readings").alias("_n"), median.alias("_m"))
    daily = rows.groupBy("publisher", "day").agg(F.count(F.lit(1)).alias("messages"), F.sum("_n").alias("readings"))
    return _on_groups(daily, group_medians(rows, ["publisher", "day"], "_m", "level"), ["publisher", "day"], "left")


def message_level_outliers(messages: DataFrame, threshold: float = MAD_THRESHOLD) -> DataFrame:
    """Messages whose level, the median of their readings, is off among their publisher's messages of the UTC day.

    The outlier rule of single messages, applied to levels: a message is flagged when its
    level is more than ``threshold`` median absolute deviations from ``day_level``, the
    median of the day's levels. Messages without publisher or readings are left out. Only
    the medians of each publisher and day are joined to the messages.
    """
    group = ["publisher", "day"]
    used = messages.where(F.col("publisher").isNotNull() & (F.size("readings") > 0))
    levels = readings_median(used).select("message_id", "publisher", utc_day(F.col("time")).alias("day"), F.col("median").alias("level"))
    placed = _on_groups(levels, group_medians(levels, group, "level", "day_level"), group)
    placed = placed.withColumn("_off", F.abs(F.col("level") - F.col("day_level")))
    spread = group_medians(placed, group, "_off", "_mad")
    score = S.mad_score(F.col("level"), F.col("day_level"), F.col("_mad"))
    rated = _on_groups(placed, spread, group).withColumn("score", score)
    return rated.where(S.is_flagged(F.col("score"), threshold)).select("message_id", *group, "level", "day_level", "score")


def calibrate_thresholds(messages: DataFrame, one_in: int = 20, present: float = MAD_THRESHOLD) -> DataFrame:
    """Per publisher, the smallest detector threshold that flags at most one of ``one_in`` of its readings.

    ``flagged_now`` is what the ``present`` threshold flags. In a message with no spread a
    reading off the median is flagged by every threshold, so some publishers have none
    that is high enough; their ``threshold`` and ``flagged`` are null.
    """
    group = ["publisher"]
    scored = mad_scores(messages).select("publisher", F.explode("scores").alias("score"))
    scored = scored.withColumn("score", F.nanvl("score", F.lit(0.0)))  # the median itself, where there is no spread

    def least_allowed(n: Column) -> Column:
        """Sorted upward, the last score that mustn't be flagged."""
        return F.array(n - F.floor(n / one_in) - 1).cast("array<long>")

    limits = group_values(scored, group, "score", least_allowed, "threshold")
    limits = limits.withColumn("threshold", F.get("threshold", F.lit(0)))
    counted = _on_groups(scored, limits, group).groupBy("publisher", "threshold").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("score") > present).alias("flagged_now"),
        F.count_if(F.col("score") > F.col("threshold")).alias("_flagged"),
    )
    high_enough = F.col("threshold") < S.inf()
    return counted.select(
        "publisher", "readings", "flagged_now",
        F.when(high_enough, F.col("threshold")).alias("threshold"), F.when(high_enough, F.col("_flagged")).alias("flagged"),
    )


def publisher_spellings(*tables: DataFrame) -> DataFrame:
    """Names that differ from another one only in case or outer blanks, and the ``name`` chosen for each.

    ``tables`` have a column ``publisher``. The spelling used most is chosen (ties: the
    smallest), and ``uses`` counts the rows with exactly this spelling. Rows are counted
    by name first, so only distinct names are compared.
    """
    names = reduce(DataFrame.unionAll, [t.select("publisher") for t in tables]).where(F.col("publisher").isNotNull())
    counted = names.groupBy("publisher").agg(F.count("*").alias("uses"))
    bare = F.lower(F.regexp_replace("publisher", r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))
    alike = Window.partitionBy(bare)
    first = F.min(F.struct((-F.col("uses")).alias("order"), F.col("publisher").alias("name"))).over(alike)["name"]
    found = counted.select("publisher", first.alias("name"), "uses", F.count("*").over(alike).alias("_spellings"))
    return found.where("_spellings > 1").drop("_spellings")


def publisher_outages(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` hours in which a publisher sent nothing.

    A stretch ends with the publisher's next message, or is still open (``resumed_at`` is
    null) at the latest time in the table. No such stretch fits between two messages of
    one period of that length, so only each period's first and last message are ordered.
    """
    length = hours * 3_600_000_000
    at = F.unix_micros("time")
    periods = messages.where(F.col("publisher").isNotNull() & F.col("time").isNotNull()).groupBy(
        "publisher", F.floor(at / F.lit(length)).alias("_period")
    ).agg(F.min("time").alias("_first"), F.max("time").alias("last_seen"))
    following = F.lead("_first").over(Window.partitionBy("publisher").orderBy("_period"))
    latest = messages.agg(F.max("time")).scalar()
    silent = F.unix_micros(F.coalesce(F.col("resumed_at"), latest)) - F.unix_micros("last_seen")
    gaps = periods.withColumn("resumed_at", following).withColumn("_silent", silent).where(F.col("_silent") > length)
    return gaps.select("publisher", "last_seen", "resumed_at", (F.col("_silent") / F.lit(1e6)).alias("silent_seconds"))
