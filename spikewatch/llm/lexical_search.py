"""Exact ranked search by words over all documents, with sparse ball trees.

A document is a sparse vector of term weights that grow with a term's frequency and
shrink with the document's length; a query's vector holds how rare its terms are. A
document's score is the inner product of both, in integers.

Every task builds ball trees over blocks of its documents. A node of a tree knows the
centroid of its documents and the radius within which they lie, so no document below
it scores more than ``query * centroid + |query| * radius``. Nodes are visited best
bound first, until no bound reaches the worst of the best scores found so far. Bounds
are rounded up by more than floating point can lose; scores at the leaves are exact.

The words of documents are read once, in a pass that keeps only terms of the queries.
The queries are dealt out in blocks of bounded size, which every task receives.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices
from spikewatch.llm.tables import written
from spikewatch.llm.word_hashes import coded_words

BEST = 10
#: Characters of query text that are searched for together (a longer query comes alone).
QUERY_CHARS = 100_000
#: Documents in one tree, and in one of its leaves at most.
TREE_ROWS = 4096
LEAF_ROWS = 64

#: Terms are runs of digits, letters and all characters beyond ASCII; A to Z count as small letters.
_TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()

_VECTORS = "doc_id long, n_terms long, terms binary, counts binary"
_FOUND = "query int, doc_id long, score long"


def coded_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(offsets, codes, dictionary)`` of each text's terms; a null text has none."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = bytes(memoryview(data)[offsets[0] : offsets[-1]] if data else b"").translate(_TERM_BYTES)
    edges = pa.py_buffer((offsets - offsets[0]).tobytes())
    return coded_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, edges, pa.py_buffer(plain)]))


class Queries(NamedTuple):
    """A block of queries: their ids, all their terms, and how often each query has which."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _query_block(rows: list[tuple]) -> Queries:
    """Texts that share an id are one query with the terms of all."""
    by_id: dict = {}
    for item_id, text in rows:
        by_id.setdefault(item_id, []).append(text or "")
    offsets, codes, dictionary = coded_terms(pa.array(["\n".join(t) for t in by_id.values()], pa.large_string()))
    found = [np.unique(codes[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]
    return Queries(list(by_id), dictionary, [t for t, _ in found], [n for _, n in found])


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Blocks of queries, read one after the other; rows of one id come together."""
    rows, chars = [], 0
    for r in queries.orderBy("item_id").toLocalIterator():
        if rows and chars > QUERY_CHARS and rows[-1][0] != r["item_id"]:
            yield _query_block(rows)
            rows, chars = [], 0
        rows.append((r["item_id"], r["text"]))
        chars += len(r["text"] or "")
    yield _query_block(rows)


def _vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Every document with a term: how many it has, and how often each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, codes, dictionary = coded_terms(batch.column("text"))
            place = pc.fill_null(pc.index_in(dictionary, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            wanted, width = place >= 0, max(len(vocabulary), 1)
            keys, counts = np.unique(owner[wanted] * width + place[wanted], return_counts=True)
            edges = (4 * np.searchsorted(keys, np.arange(batch.num_rows + 1) * width)).astype(np.int32)

            def packed(values: np.ndarray) -> pa.Array:
                data = pa.py_buffer(values.astype(np.int32).tobytes())
                return pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(edges.tobytes()), data])

            n = np.diff(offsets)
            out = [batch.column("doc_id"), pa.array(n), packed(keys % width), packed(counts)]
            yield pa.RecordBatch.from_arrays(out, names=["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, _VECTORS)


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def _holders(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("terms")), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(total)], names=["term", "n"])

    holders = np.zeros(n_terms, np.int64)
    for r in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holders[r["term"]] = r["n"]
    return holders


class BallTree:
    """A balanced tree over sparse vectors, each with at least one entry.

    ``order`` lists the vectors so that every node holds a run of them. Node ``i`` has the
    children ``2 i + 1`` and ``2 i + 2``.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf: int = LEAF_ROWS):
        n = len(starts) - 1
        lengths = np.diff(starts)
        row, weights = np.repeat(np.arange(n), lengths), values.astype(float)
        squares = np.add.reduceat(weights * weights, starts[:-1])
        self.order, edges = np.arange(n), np.array([0, n])
        self.runs, centroids, radii = [], [], []
        while True:
            nodes, sizes = len(edges) - 1, np.diff(edges)
            node = np.empty(n, np.int64)
            node[self.order] = np.repeat(np.arange(nodes), sizes)
            cell = node[row] * width + terms

            def farthest(pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """Each vector's squared distance from its node's pivot, and the farthest vector of each node."""
                dots = np.add.reduceat(weights * pivots.reshape(-1)[cell], starts[:-1])
                apart = squares - 2 * dots + np.einsum("ij,ij->i", pivots, pivots)[node]
                by_distance = self.order[np.lexsort((apart[self.order], node[self.order]))]
                return apart, by_distance[edges[1:] - 1]

            def dense(vectors: np.ndarray) -> np.ndarray:
                out = np.zeros((nodes, width))
                for i, v in enumerate(vectors):
                    out[i, terms[starts[v] : starts[v + 1]]] = weights[starts[v] : starts[v + 1]]
                return out

            centers = np.bincount(cell, weights, nodes * width).reshape(nodes, width) / sizes[:, None]
            apart, far = farthest(centers)
            # What rounding may have taken from a difference of large squares.
            slack = 1e-9 * (squares + np.einsum("ij,ij->i", centers, centers)[node])
            reach = np.sqrt(np.maximum(apart, 0) + slack)
            centroids.append(centers)
            radii.append(np.maximum.reduceat(reach[self.order], edges[:-1]))
            self.runs += list(zip(edges[:-1].tolist(), edges[1:].tolist()))
            if sizes.max() <= leaf or sizes.min() < 2:
                break
            # Halves by which of two vectors far from each other is nearer.
            one = dense(far)
            from_one, other = farthest(one)
            from_other, _ = farthest(dense(other))
            self.order = self.order[np.lexsort(((from_one - from_other)[self.order], node[self.order]))]
            middles = (edges[:-1] + edges[1:]) // 2
            edges = np.concatenate([np.stack([edges[:-1], middles], axis=1).reshape(-1), edges[-1:]])
        self.centroids, self.radii = np.concatenate(centroids), np.concatenate(radii)
        self.first_leaf = len(self.runs) - (len(edges) - 1)
        # Vectors in the order of the tree, so that a leaf's entries lie together.
        where = np.repeat(starts[self.order] - np.concatenate([[0], np.cumsum(lengths[self.order])[:-1]]), lengths[self.order])
        where += np.arange(len(terms))
        self.terms, self.values = terms[where], values[where]
        self.starts = np.concatenate([[0], np.cumsum(lengths[self.order])])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector of a node has a larger inner product with a query (query, node)."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        return (queries @ self.centroids.T + lengths[:, None] * self.radii) * (1 + 1e-9) + 1

    def scores(self, node: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a leaf and their exact inner products with an integer query."""
        first, last = self.runs[node]
        a, b = self.starts[first], self.starts[last]
        return self.order[first:last], np.add.reduceat(query[self.terms[a:b]] * self.values[a:b], self.starts[first:last] - a)


def _better(found: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` highest scores above 0 of both, equal ones by id."""
    ids, scores = np.concatenate([found[0], ids]), np.concatenate([found[1], scores])
    top = np.lexsort((ids, -scores))[:best]
    top = top[scores[top] > 0]
    return ids[top], scores[top]


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, found: list, best: int) -> None:
    """Adds what a tree holds to the ``best`` documents ``found`` so far for each query."""
    for q, bounds in enumerate(tree.bounds(queries.astype(float)).tolist()):
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            least = found[q][1][-1] if len(found[q][1]) == best else 1
            if -bound < least:
                break
            if node < tree.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_nodes, (max(bound, -bounds[child]), child))
                continue
            rows, scores = tree.scores(node, queries[q])
            good = scores >= least
            if good.any():
                found[q] = _better(found[q], ids[rows[good]], scores[good], best)


def _search(vectors: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The ``best`` documents of each query as ``query``, its number in the block, ``doc_id`` and ``score``."""
    width = len(queries.vocabulary)
    n_docs, n_all = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holders = _holders(vectors, width)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    # Documents without ids come last among equal scores.
    no_id = np.iinfo(np.int64).max

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = np.zeros((len(queries.ids), width), np.int64)
        for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
            weighted[q, terms] = rarity[terms] * repeats
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weighted)
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(first, TREE_ROWS)
                lengths, which = np.unique(part.column("n_terms").to_numpy(), return_inverse=True)
                # Python's integers, since the product may exceed 64 bits.
                damping = np.array([25 + 75 * int(n) * n_docs // n_all for n in lengths], np.int64)[which]
                sizes = pc.binary_length(part.column("terms")).to_numpy() // 4
                times = _joined(part.column("counts"))
                values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, sizes))
                ids = pc.fill_null(part.column("doc_id"), no_id).to_numpy()
                tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), _joined(part.column("terms")), values, width)
                search_tree(tree, ids, weighted, found, best)
        number = np.repeat(np.arange(len(found), dtype=np.int32), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        ids = pa.array(ids, mask=ids == no_id)
        yield pa.RecordBatch.from_arrays([pa.array(number), ids, pa.array(scores)], names=["query", "doc_id", "score"])

    return vectors.where(F.length("terms") > 0).mapInArrow(find, _FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every query, from all ``docs``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Ranks count
    from 1, equal scores by ``doc_id``, null ids last; documents that share no term with a
    query aren't returned. Texts with the same ``item_id`` are one query. Null and empty
    texts have no terms; a document stored twice is ranked twice; other columns are
    ignored; empty tables give no rows.
    """
    spark, out = docs.sparkSession, None
    for block in _query_blocks(queries.select("item_id", F.col("text").cast("string"))):
        if not len(block.vocabulary):
            continue
        vectors = written(_vectors(docs, block.vocabulary), "vectors")
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(vectors, block, best).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        named = ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")
        out = named if out is None else out.unionAll(named)
    if out is None:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("score")).limit(0)
    return out
