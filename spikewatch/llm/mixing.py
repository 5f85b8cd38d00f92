"""Mixing sources to target weights: how often each document goes into the mix.

Sources share a budget of words by weight, though none gives more than a few times its
size. A source whose share is above its size gives all its documents as often as they
fit, and part of them once more. Which part is planned over the number of documents of
each length: an even share of all lengths first, then a subset-sum program over the
bounded numbers that are left, which fills the remaining budget as exactly as lengths
allow. Of each length, the planned number of documents is chosen by a seeded hash.

A source of W words has fewer than ``sqrt(2 * W)`` lengths, so its plan fits one task.
Documents are chosen in buckets of their hash, so a length that a third of all
documents share is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.tables import written
from spikewatch.operators.listing import with_places

#: Weights of the sources in their order, repeated as needed.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_TIMES = 3
#: Words that the subset-sum program plans, at most about twice as many.
EXACT_WORDS = 1 << 16
#: Parts of a length's documents that are chosen from separately.
BUCKETS = 4096


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def closest_subset(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many of ``counts[i]`` items of each length add up as near as possible to ``budget`` (ties: below it)."""
    taken = np.zeros(len(lengths), np.int64)
    if budget <= 0 or not len(lengths):
        return taken
    room = budget + int(lengths.max()) if lengths.max() < budget else 2 * budget
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    last = np.full(room + 1, -1)  # which bundle reached a sum first
    bundles = []
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        left, size = min(int(counts[i]), room // int(lengths[i])), 1
        while left and not reached[budget]:
            n = min(size, left)
            words = n * int(lengths[i])
            new = reached[: room + 1 - words] & ~reached[words:]
            last[words:][new] = len(bundles)
            reached[words:] |= new
            bundles.append((i, n, words))
            left, size = left - n, 2 * size
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    while total:
        i, n, words = bundles[last[total]]
        taken[i] += n
        total -= words
    return taken


def plan_source(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT_WORDS, seed: int = 0) -> np.ndarray:
    """How many of ``counts[i]`` documents of each length (ascending) to take for ``budget`` words in all.

    The numbers follow the source's own mix of lengths, but for what the exact part decides.
    """
    whole = int((lengths * counts).sum())
    if budget >= whole:
        return counts.copy()
    # Every so manieth document in order of length.
    share = max(budget - exact, 0) / max(whole, 1)
    upto = np.floor(np.cumsum(counts) * share).astype(np.int64)
    taken = np.minimum(np.diff(upto, prepend=0), counts)
    left = budget - int((lengths * taken).sum())
    for i in range(len(lengths) - 1, -1, -1):  # long documents may have made it too much or too little
        if 0 <= left <= 2 * exact:
            break
        step = (left - exact) // int(lengths[i])
        step = min(max(step, -int(taken[i])), int(counts[i] - taken[i]))
        taken[i] += step
        left -= step * int(lengths[i])
    return taken + closest_subset(lengths, counts - taken, left, seed)


def share_out(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TIMES) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words each gives to a mix as large as all together.

    Weights go round by the order of ``source``, null last. Shares above ``most`` times a
    source's size are cut to that, and the rest is shared anew by weight.
    """
    weight = F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights))
    placed = with_places(sources, [F.col("source").asc_nulls_last()]).withColumn("weight", weight)
    cap = most * F.col("source_size")
    total, level, full = None, 0.0, -1
    while True:
        is_full = cap <= level * F.col("weight")
        n, words, used, open_weight = placed.agg(
            F.count_if(is_full), F.sum("source_size"), F.sum(F.when(is_full, cap)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not open_weight:
            break
        total, full = words, n
        level = (total - (used or 0)) / open_weight
    target = F.least(cap.cast("double"), F.lit(float(level)) * F.col("weight"))
    return placed.select("source", "source_size", target.alias("target"))


def mix_documents(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TIMES, seed: int = 7
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it.

    ``size`` is a text's number of words, ``taken`` a multiple of it, up to ``most`` times.
    The same documents and seed give the same mix. A null ``source`` is a source of its
    own; null and empty texts have no words; rows that repeat an id are chosen one by
    one; other columns are ignored; an empty table gives no rows.
    """
    # A key that is never null, with the empty name apart from a missing one.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    draw = F.xxhash64(F.lit(seed), "doc_id", F.length("text"))
    sized = docs.select(F.col("doc_id").cast("long"), key.alias("key"), n_words(F.col("text")).alias("size"), draw.alias("draw"))
    sized = written(sized.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int")), "sizes")
    buckets = written(sized.groupBy("key", "size", "bucket").agg(F.count("*").alias("n")), "buckets")
    lengths = buckets.groupBy("key", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = F.when(F.col("key") != "", F.substr("key", F.lit(2)))
    targets = written(share_out(sizes.select(named.alias("source"), "source_size"), weights, most), "targets")
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")

    def plan(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        size, n = (table.column(c).to_numpy() for c in ("size", "n"))
        times, rest = divmod(round(table.column("target")[0].as_py()), max(table.column("source_size")[0].as_py(), 1))
        more, full = np.zeros(len(size), np.int64), size > 0
        more[full] = plan_source(size[full], n[full], rest, seed=seed)
        return table.select(_SOURCE).append_column("times", pa.array(np.full(len(size), times))).append_column("more", pa.array(more))

    planned = lengths.join(targets, "key").groupBy("key").applyInArrow(plan, f"{_PLANNED}, times long, more long")
    before = Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    chosen = buckets.join(planned, ["key", "size"]).select(
        *_SOURCE, "bucket", "times", (F.col("more") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("more")
    )
    drawn = Window.partitionBy("key", "size", "bucket").orderBy("draw", "doc_id")
    times = F.col("times") + F.when(F.row_number().over(drawn) <= F.col("more"), 1).otherwise(0)
    return sized.join(chosen, ["key", "size", "bucket"]).select(
        "doc_id", "size", "source_size", "target", (times * F.col("size")).alias("taken")
    )


_SOURCE = ["key", "size", "source_size", "target"]
_PLANNED = "key string, size long, source_size long, target double"
