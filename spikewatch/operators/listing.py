"""Listing the result collection: publisher lists, sorted pages, counts and latest rows.

Sorting follows the read API: each key is ``field`` or ``field,asc|desc``
(ascending by default) over ``id, publisher, time, stats.median, stats.mean,
stats.sd``; nulls sort lowest (first ascending, last descending); ``id``
ascending breaks remaining ties, so every order is total and pages are stable.
Strings compare by code point (Spark compares UTF-8 bytes).

A page is a top-k (``TakeOrderedAndProject``): every task keeps only the rows up to the
page's end, and one task merges them. A page that lies deep is first brought near a start:
from a random sample of rows, two bounds are taken between which the page should lie, the
rows before each are counted, and only what lies between them is looked at further. To
number every row of an ordering (:func:`with_places`), a range-partitioned sort and
per-partition counts are used, never a single-partition window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.schemas import RESULT_COLUMNS
from spikewatch.session import work_root

SORT_FIELDS = ("id", "publisher", "time", "stats.median", "stats.mean", "stats.sd")
DIRECTIONS = ("asc", "desc")
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 2000
# Rows that a page's start may have before it when the page is sorted out.
NEAR_ROWS = 100_000
# Rows sampled to find bounds around a page.
SAMPLED_ROWS = 10_000


#: Stands for every publisher where null names the missing one.
ALL = object()


@dataclass(frozen=True)
class SortKey:
    field: str
    descending: bool = False

    def column(self) -> Column:
        c = F.col(self.field)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def parse_sort(entries: Sequence[str] | None) -> list[SortKey]:
    """Parses ``['field', 'field,desc', ...]``; raises ``ValueError`` for an unknown field or direction."""
    keys = []
    for entry in entries or ():
        parts = entry.split(",")
        field = parts[0]
        direction = parts[1].lower() if len(parts) > 1 else "asc"
        if field not in SORT_FIELDS or direction not in DIRECTIONS or len(parts) > 2:
            raise ValueError(f"cannot sort by {entry!r}")
        keys.append(SortKey(field, direction == "desc"))
    return keys


def order_columns(keys: Sequence[SortKey]) -> list[Column]:
    """The sort keys followed by ``id`` ascending as the final tie-break."""
    return [k.column() for k in keys] + [F.col("id").asc_nulls_first()]


def sort_key(keys: Column) -> Column:
    """One value that sorts ascending as an array ``keys`` of ``(field, descending)`` does, whichever fields it names.

    Every key gives a part of the same type: a rank for null and NaN, a whole number, a
    fraction and a text. Descending texts are written with inverted hexadecimal digits
    and an end that comes after all of them.
    """

    def part(k: Column) -> Column:
        down, field = k["descending"], k["field"]
        text = F.when(field == "id", F.col("id")).when(field == "publisher", F.col("publisher"))
        whole = F.when(field == "time", F.unix_micros("time"))
        number = F.coalesce(*[F.when(field == f, F.col(f)) for f in SORT_FIELDS if f.startswith("stats.")])
        missing = text.isNull() & whole.isNull() & number.isNull()
        rank = F.when(missing, F.when(down, 2).otherwise(0)).when(F.coalesce(F.isnan(number), F.lit(False)) & down, 0).otherwise(1)
        inverted = F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
        return F.struct(
            rank.alias("rank"),
            F.when(down, -whole).otherwise(whole).alias("whole"),
            F.when(down, -number).otherwise(number).alias("number"),
            F.when(down, inverted).otherwise(text).alias("text"),
        )

    return F.transform(keys, part)


def _key_array(keys: Sequence[SortKey]) -> Column:
    named = [F.struct(F.lit(k.field).alias("field"), F.lit(k.descending).alias("descending")) for k in keys]
    return F.array(*named) if named else F.array().cast("array<struct<field: string, descending: boolean>>")


def _from_near(results: DataFrame, keys: Sequence[SortKey], start: int, size: int) -> tuple[DataFrame, int]:
    """Rows that hold the page ``[start, start + size)``, and how many of them come before it.

    Every round leaves a small share of the rows. Sampling decides how many rounds it
    takes, not what is found: bounds are used only if the counted rows confirm them.
    """
    key = F.struct(sort_key(_key_array(keys)).alias("sort"), F.col("id").alias("id"))
    rest = results
    while start > NEAR_ROWS:
        sample = rest.orderBy(F.rand(start)).limit(SAMPLED_ROWS).select(key.alias("key")).orderBy("key")
        sample = sample.withColumn("nth", F.row_number().over(Window.orderBy("key")) - 1).checkpoint()
        n, sampled = rest.count(), sample.count()
        if start >= n:
            return rest.limit(0), 0
        # Four standard deviations of a sampled rank.
        spread = 2 * math.isqrt(sampled) + 1
        at = sampled * start // n
        ends = {"low": at - spread, "high": sampled * (start + size) // n + spread}
        bounds = {name: sample.where(F.col("nth") == nth).select("key").scalar() for name, nth in ends.items()}
        below = rest.agg(*[F.count_if(key < b).alias(name) for name, b in bounds.items()]).first()
        narrowed = rest
        if 0 < below["low"] <= start:
            narrowed, start = narrowed.where(key >= bounds["low"]), start - below["low"]
        if ends["high"] < sampled and below["high"] >= start + size:
            narrowed = narrowed.where(key < bounds["high"])
        if narrowed is rest:
            break
        rest = narrowed
    return rest, start


def publisher_matches(publisher: str | None) -> Column:
    """Exact publisher match; a null parameter matches rows with a null publisher."""
    return F.col("publisher").eqNullSafe(F.lit(publisher))


def filter_by_publisher(results: DataFrame, publisher: str | None) -> DataFrame:
    """All rows of one publisher (pushed to the Parquet scan as an equality filter)."""
    return results.where(publisher_matches(publisher))


def page_results(
    results: DataFrame, sort: Sequence[str] | None = None, page: int = 0, size: int | None = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """One zero-based page under the given sort, with ``place`` in the whole ordering.

    ``size=None`` returns the whole sorted collection, unpaged.
    """
    orders = order_columns(parse_sort(sort))
    if size is None:
        return with_places(results, orders).select("place", *results.columns)
    if page < 0 or size < 1:
        raise ValueError("page must be >= 0 and size >= 1")
    start = page * size
    rows, before = _from_near(results, parse_sort(sort), start, size)
    top = rows.orderBy(*orders).offset(before).limit(size)
    place = F.row_number().over(Window.orderBy(*orders)) - 1 + F.lit(start)
    return top.select(place.cast("long").alias("place"), *results.columns)


def page_counts(results: DataFrame, size: int = DEFAULT_PAGE_SIZE, publisher: str | None = ALL) -> DataFrame:
    """``size, total_elements, total_pages`` for a listing: all rows, or one publisher's (null is one too)."""
    rows = results if publisher is ALL else filter_by_publisher(results, publisher)
    total = rows.agg(F.count(F.lit(1)).alias("total_elements"))
    return total.select(
        F.lit(size).cast("int").alias("size"),
        "total_elements",
        F.ceil(F.col("total_elements") / F.lit(size)).cast("long").alias("total_pages"),
    )


def _with_totals(page: DataFrame, counts: DataFrame) -> DataFrame:
    """Attaches the one-row totals to every row of a page as scalar subqueries."""
    return page.withColumn("total_elements", counts.select("total_elements").scalar()).withColumn(
        "total_pages", counts.select("total_pages").scalar()
    )


def browse_results(results: DataFrame, sort: Sequence[str] | None = None, page: int = 0,
                   size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of the whole collection with ``total_elements, total_pages, number, size`` on each row."""
    rows = _with_totals(page_results(results, sort, page, size), page_counts(results, size))
    return rows.withColumn("number", F.lit(page).cast("int")).withColumn("size", F.lit(size).cast("int"))


def publisher_search(results: DataFrame, publisher: str | None, sort: Sequence[str] | None = ("time,desc",),
                     page: int = 0, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of one publisher's rows with the publisher's ``total_elements`` and ``total_pages``."""
    rows = filter_by_publisher(results, publisher)
    return _with_totals(page_results(rows, sort, page, size), page_counts(rows, size))


def latest_for_publisher(results: DataFrame, publisher: str | None, n: int = 1) -> DataFrame:
    """The ``n`` most recent rows of one publisher, newest first (null time last), with ``rank``."""
    orders = [F.col("time").desc_nulls_last(), F.col("id").asc_nulls_first()]
    top = filter_by_publisher(results, publisher).orderBy(*orders).limit(n)
    rank = F.row_number().over(Window.orderBy(*orders)).cast("int")
    return top.select(rank.alias("rank"), *results.columns)


def latest_per_publisher(results: DataFrame) -> DataFrame:
    """Every non-null publisher's latest row: greatest time (null only if no other), then smallest id.

    The winners are chosen from three narrow columns (publisher, time, id) by
    one aggregation whose partial step runs before the shuffle, so a publisher
    holding a third of the rows costs one row per task. The winning
    ``(publisher, id)`` pairs, one per publisher, then select the full rows
    with a semi join on a key that is unique.
    """
    order_key = F.struct(
        F.col("time").isNull().alias("no_time"),
        (-F.unix_micros("time")).alias("neg_time"),
        F.col("id").alias("id"),
    )
    winners = (
        results.where(F.col("publisher").isNotNull())
        .groupBy(F.col("publisher").alias("_wpub"))
        .agg(F.min(order_key)["id"].alias("_wid"))
    )
    cond = (F.col("publisher") == F.col("_wpub")) & (F.col("id") == F.col("_wid"))
    latest = results.join(winners, cond, "left_semi")
    return latest.select("publisher", *[c for c in RESULT_COLUMNS if c != "publisher"])


def latest_results_with_totals(results: DataFrame) -> DataFrame:
    """Every non-null publisher's results with its greatest time, ties included, and its number of results.

    A null time counts as the earliest. Only one row per publisher is joined back.
    """
    tops = results.where(F.col("publisher").isNotNull()).groupBy(F.col("publisher").alias("_publisher")).agg(
        F.max("time").alias("_time"), F.count(F.lit(1)).alias("total_elements")
    )
    same = (F.col("publisher") == F.col("_publisher")) & F.col("time").eqNullSafe(F.col("_time"))
    return results.join(tops, same).select(*results.columns, "total_elements")


def publisher_result_counts(results: DataFrame, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows and pages of ``size`` per publisher, null publisher as its own group."""
    counts = results.groupBy("publisher").agg(F.count(F.lit(1)).alias("total_elements"))
    return counts.withColumn("total_pages", F.ceil(F.col("total_elements") / F.lit(size)).cast("long"))


def with_places(df: DataFrame, orders: Sequence[Column], name: str = "place",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``: each row's 0-based position in the total order ``orders``.

    The rows are range-partitioned and sorted within partitions; each row's
    index inside its partition and the partition's row count give its place.
    The sorted rows are checkpointed to the shared checkpoint folder so that the
    counts and the rows come from one materialisation, whatever runs twice.
    The broadcast table of partition start offsets holds one row per partition.
    There are as many range partitions as the session has shuffle partitions.

    With ``group_cols``, places count within each group (null is a group):
    the rows are ordered by the groups first, and each row's place is its
    global place minus its group's first place. Group starts are found per
    (range partition, group) and joined back on that pair, so a group holding a
    third of the rows is still spread over many partitions and tasks.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [F.col(g).asc_nulls_first() for g in group_cols] + list(orders)
    part = F.spark_partition_id()
    s = (
        df.repartitionByRange(parts, *orders)
        .sortWithinPartitions(*orders)
        .withColumn("_wp_part", part)
        .withColumn("_wp_idx", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = s.groupBy("_wp_part").agg(F.count(F.lit(1)).alias("_wp_n"))
    before = Window.orderBy("_wp_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_wp_part", F.coalesce(F.sum("_wp_n").over(before), F.lit(0)).alias("_wp_start"))
    out = s.join(F.broadcast(starts), "_wp_part").withColumn(name, F.col("_wp_start") + F.col("_wp_idx"))
    if group_cols:
        firsts = (
            s.groupBy("_wp_part", *group_cols)
            .agg(F.min("_wp_idx").alias("_wp_first"))
            .join(F.broadcast(starts), "_wp_part")
            .withColumn("_wp_first", F.col("_wp_start") + F.col("_wp_first"))
        )
        group_first = firsts.groupBy(*[F.col(g).alias("_wg_" + g) for g in group_cols]).agg(
            F.min("_wp_first").alias("_wp_group_first")
        )
        same = [F.col(g).eqNullSafe(F.col("_wg_" + g)) for g in group_cols]
        keyed = firsts.select("_wp_part", *group_cols).join(group_first, _all(same)).select(
            F.col("_wp_part").alias("_wk_part"), *[F.col(g).alias("_wk_" + g) for g in group_cols], "_wp_group_first"
        )
        on = [F.col("_wp_part") == F.col("_wk_part")] + [F.col(g).eqNullSafe(F.col("_wk_" + g)) for g in group_cols]
        out = out.join(keyed, _all(on)).withColumn(name, F.col(name) - F.col("_wp_group_first"))
        out = out.drop("_wk_part", "_wp_group_first", *["_wk_" + g for g in group_cols])
    return out.drop("_wp_part", "_wp_idx", "_wp_start")


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def distinct_publishers(results: DataFrame) -> DataFrame:
    """Every non-null publisher once, with its 1-based ``position`` in code-point order."""
    pubs = results.where(F.col("publisher").isNotNull()).select("publisher").distinct()
    placed = with_places(pubs, [F.col("publisher").asc()], "_place")
    return placed.select("publisher", (F.col("_place") + 1).cast("int").alias("position"))


def page_walk(results: DataFrame, sort: Sequence[str] | None = ("time,asc",), size: int = 1000) -> DataFrame:
    """Every row's ``page`` and ``slot`` when the listing is read page by page until an empty page.

    Equivalent to requesting pages 0, 1, 2, ... in turn, computed in one pass.
    """
    placed = with_places(results.select("id", "publisher", "time", "stats"), order_columns(parse_sort(sort)))
    return placed.select(
        "id",
        (F.floor(F.col("place") / size)).cast("int").alias("page"),
        (F.col("place") % size).cast("int").alias("slot"),
    )


def preview_results(results: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by id: a top-n, never a full sort."""
    return results.orderBy(F.col("id").asc_nulls_first()).limit(n)
