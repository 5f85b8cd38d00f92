"""Near-duplicate documents by the similarity of their sets of five-word shingles.

1. Documents with equal sets form a class, whatever their number.
2. Each class gets a sketch of some hundred values, its coordinates. Shingles are thrown into the
   coordinates by hash, each keeping its smallest, in rounds until none is empty;
   after as many rounds as there are coordinates, each further round fills one of them for certain. A long
   text needs one round, and the share of equal coordinates is concentrated
   around the Jaccard similarity as if coordinates were independent.
3. Runs of ``BAND_ROWS`` coordinates are bands. Classes with an equal band are linked
   to the smallest class of that bucket, and connected classes form a cluster of
   candidates: no pairs are listed. There are as many bands as it takes for a pair of
   the least similarity wanted to miss them all once in a million times.
4. Within clusters, all full sets are compared exactly, by multiplying incidence
   matrices. A cluster of more than ``BLOCK`` classes is dealt out as pairs of
   blocks. Only as many links are returned as join the similar classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices
from spikewatch.llm.components import connected_components
from spikewatch.llm.tables import written
from spikewatch.llm.word_hashes import hashed_words, mix

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BAND_ROWS = 7
#: Chance that a pair of exactly the least similarity shares no band.
MISSED = 1e-6
#: Classes whose sets are compared in one go.
BLOCK = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def bands_for(percent: int) -> int:
    """How many bands find all pairs of ``percent`` similarity but a share of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** BAND_ROWS)))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles; a shorter text is one shingle as a whole."""
    offsets, words = hashed_words(texts)

    def hashed(columns: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(columns[0]), len(columns), np.uint64)
        for c in columns:
            total = mix(total * _STEP + c)
        return total

    n = len(words) - size + 1
    long = hashed([words[i : i + n] for i in range(size)]) if n > 0 else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            out.append(np.unique(long[a : b - size + 1]))
        else:
            out.append(hashed([words[i : i + 1] for i in range(a, b)]) if b > a else np.zeros(0, np.uint64))
    return out


def sketch_sets(sets: list[np.ndarray], coordinates: int = BAND_ROWS * bands_for(MIN_PERCENT)) -> np.ndarray:
    """One row of ``coordinates`` values for each set (none may be empty)."""
    t = coordinates
    sketch = np.full((len(sets), t), _NONE)
    flat = sketch.reshape(-1)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i, step in enumerate(np.arange(1, 2 * t + 1, dtype=np.uint64) * _STEP):
        if not len(items):
            break
        h = mix(items + step)
        bins = (h >> np.uint64(48)).astype(np.int64) % t if i < t else i - t
        # A value of an earlier round is always smaller.
        np.minimum.at(flat, owner * t + bins, np.uint64(i << 48) | (h & np.uint64(2**48 - 1)))
        unfilled = (sketch == _NONE).any(axis=1)[owner]
        items, owner = items[unfilled], owner[unfilled]
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of each sketch, different between bands."""
    rows = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(rows.shape[2]):
        keys = mix(keys * _STEP + rows[:, :, i])
    return keys.view(np.int64)


def _describe(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = band_keys(sketch_sets([sets[i] for i in full], bands * BAND_ROWS), bands) if full else np.zeros((0, bands), np.int64)
            counts = np.zeros(len(sets), np.int64)
            counts[full] = bands
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(keys.reshape(-1))),
                ],
                names=["doc_id", "node", "n_shingles", "bands"],
            )

    return described


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of each set's group: sets are in one group if links of ``percent`` similarity connect them."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    items, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), sizes)
    shared = holders[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((m, m), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((m, width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(m, -1)
    for i in range(m):
        if group[i] < 0:
            found = np.zeros(m, bool)
            edge = np.array([i])
            while len(edge):
                found[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~found)
            group[found] = i
    return group


def _verified(table: pa.Table, percent: int) -> pa.Table:
    """Links between the similar classes of each cluster in ``table``."""
    table = table.sort_by("cluster").combine_chunks()
    nodes, data = table.column("node").to_pylist(), table.column("shingles").to_pylist()
    clusters = table.column("cluster").to_pylist()
    starts = [i for i in range(len(clusters)) if i == 0 or clusters[i] != clusters[i - 1]] + [len(clusters)]
    links = []
    for a, b in zip(starts, starts[1:]):
        if b - a > 1:
            group = similar_groups([np.frombuffer(x, np.uint64) for x in data[a:b]], percent)
            links += [(nodes[a + i], nodes[a + g]) for i, g in enumerate(group) if i != g]
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})


def _candidates(classes: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of every class that shares a band with another."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = banded.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(links).withColumnRenamed("root", "cluster")


def _similar_links(docs: DataFrame, classes: DataFrame, block: int, percent: int) -> DataFrame:
    """``a`` and ``b``: enough links between similar classes to connect each group of them."""
    clusters = written(_candidates(classes), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    bundles = clusters.count() // block + 1
    wanted = clusters.join(sizes, "cluster").join(classes.select("node", F.col("doc_id").alias("class__id")), "node")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("class__id"))).select("text", "node", "cluster", "blocks")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            # Other rows may carry the id of the row that stands for a class.
            own = [xxhash.xxh3_128_digest(s) == n for s, n in zip(sets, batch.column("node").to_pylist())]
            shingles = pa.array([s.tobytes() if ok else None for s, ok in zip(sets, own)], pa.binary())
            out = pa.RecordBatch.from_arrays([*batch.columns[1:], shingles], names=["node", "cluster", "blocks", "shingles"])
            yield out.filter(pa.array(own, pa.bool_()))

    sets = found.mapInArrow(collect, "node binary, cluster binary, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != own)
    pairs = F.transform(others, lambda i: F.xxhash64("cluster", F.least(i, own), F.greatest(i, own)))
    task = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(bundles)))).otherwise(pairs)
    return sets.select("node", "cluster", "shingles", F.explode(task).alias("task")).groupBy("task").applyInArrow(
        lambda table: _verified(table, percent), "a binary, b binary"
    )


def near_duplicates(docs: DataFrame, block: int = BLOCK, percent: int = MIN_PERCENT) -> DataFrame:
    """Every row of ``docs`` with its group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (whether the row has that id). Two documents are linked if their shingle
    sets have a Jaccard similarity of ``percent`` percent or more, and a group is what
    links connect. Null, empty and blank texts are linked with nothing. Rows that
    repeat an id are kept or dropped alike; a null id stands for its group only if
    there is no other. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = written(
        texts.mapInArrow(_describe(bands_for(percent)), "doc_id long, node binary, n_shingles long, bands array<long>"), "sketches"
    )
    classes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    classes = written(classes, "classes")
    groups = connected_components(_similar_links(docs, classes, block, percent))
    ids = classes.select("node", "doc_id").join(groups, "node", "left").select(
        "node", F.col("doc_id").alias("least"), F.coalesce("root", "node").alias("root")
    )
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(least, "root").select("node", "component_id")
    rows = described.select("doc_id", "node", "n_shingles")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    alone = rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = rows.where("node is not null").join(named, "node").select("doc_id", "n_shingles", component.alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
