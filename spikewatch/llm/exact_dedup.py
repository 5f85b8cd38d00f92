"""Exact deduplication with an index of cuckoo filters.

Texts are compared by the SHA-256 digest of their characters without blanks. The
digests are dealt into buckets. A bucket holds a cuckoo filter of short
fingerprints and, behind it, the live digests themselves. A digest that the
filter doesn't know is new without further reading; a hit is verified against
the bucket's digests. Digests can be deleted again. When a filter overflows, it is
rebuilt at twice the size from the stored digests.

Copies are counted per batch of rows before they are shuffled, so a text with any
number of copies reaches its bucket as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import written

#: Distinct texts that a bucket is laid out for.
BUCKET_DIGESTS = 50_000

_WAYS = 4
_KICKS = 200

DIGESTS = "doc_id long, digest binary, n_chars long"
INDEX = "bucket int, cells binary, digests binary"


class DigestBucket:
    """A cuckoo filter in front of the digests that it stands for."""

    def __init__(self, digests: Iterable[bytes] = (), cells: bytes | None = None):
        self.live = set(digests)
        self.cells = np.frombuffer(cells, np.uint16).reshape(-1, _WAYS).copy() if cells else self._built(4)

    def _built(self, n_cells: int) -> np.ndarray:
        """A filter of all live digests with ``n_cells`` cells, a power of two, or more if they don't fit."""
        while True:
            self.cells = np.zeros((n_cells, _WAYS), np.uint16)
            if all(self._put(*self._place(d)) for d in self.live):
                return self.cells
            n_cells *= 2

    def _place(self, digest: bytes) -> tuple[int, int]:
        """(fingerprint, first cell): taken from bytes that don't choose the bucket."""
        return int.from_bytes(digest[8:10], "little") or 1, int.from_bytes(digest[10:16], "little") % len(self.cells)

    def _other(self, mark: int, cell: int) -> int:
        """A fingerprint's second cell from its first, and the first from the second."""
        return (cell ^ (mark * 0x5BD1E995)) % len(self.cells)

    def _put(self, mark: int, cell: int) -> bool:
        for _ in range(_KICKS):
            for c in (cell, self._other(mark, cell)):
                row = self.cells[c]
                for way in range(_WAYS):
                    if row[way] == 0:
                        row[way] = mark
                        return True
            way = (mark ^ cell) % _WAYS
            cell = c
            mark, self.cells[cell, way] = int(self.cells[cell, way]), mark
            cell = self._other(mark, cell)
        return False

    def holds(self, digest: bytes) -> bool:
        """Whether ``digest`` is live: the filter's answer, verified if it is a hit."""
        mark, cell = self._place(digest)
        hit = mark in self.cells[cell] or mark in self.cells[self._other(mark, cell)]
        return hit and digest in self.live

    def insert(self, digest: bytes) -> bool:
        """Adds a digest; False if it was live already."""
        if self.holds(digest):
            return False
        self.live.add(digest)
        if not self._put(*self._place(digest)):
            self._built(2 * len(self.cells))
        return True

    def delete(self, digest: bytes) -> bool:
        """Removes a digest; False if it was not live."""
        if not self.holds(digest):
            return False
        self.live.discard(digest)
        mark, cell = self._place(digest)
        row = next(r for r in (self.cells[cell], self.cells[self._other(mark, cell)]) if mark in r)
        row[int(np.flatnonzero(row == mark)[0])] = 0
        return True


def content_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text without the blanks U+0020 and U+0009 to U+000D; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", ""), 256))


def digest_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, content ``digest`` and ``n_chars`` (code points of the original text) of every row."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"),
        content_digest(text).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
    )


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    first = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
    return rows.withColumn("bucket", F.pmod(first, F.lit(buckets)).cast("int"))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch as one row: how many, and the one to keep."""
    for batch in batches:
        table = pa.table(batch).sort_by([("n_chars", "descending"), ("doc_id", "ascending")])
        table = table.group_by("digest", use_threads=False).aggregate(
            [("doc_id", "first"), ("n_chars", "max"), ("digest", "count")]
        )
        yield from table.select(["digest", "n_chars_max", "doc_id_first", "digest_count"]).rename_columns(
            ["digest", "n_chars", "doc_id", "copies"]
        ).combine_chunks().to_batches()


def group_copies(digests: DataFrame, bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """``digest``, ``keep_id`` and ``group_size`` of every distinct text among ``digests``.

    Of equal texts, the row with the most characters stays, then the smallest id
    (null ids last).
    """
    buckets = digests.count() // bucket_digests + 1

    def fold(table: pa.Table) -> pa.Table:
        bucket, groups = DigestBucket(), {}
        columns = [table.column(c).to_pylist() for c in ("digest", "n_chars", "doc_id", "copies")]
        for digest, n_chars, doc_id, copies in zip(*columns):
            rank = (-n_chars, doc_id is None, doc_id or 0)
            if bucket.insert(digest):
                groups[digest] = [rank, doc_id, copies]
            else:
                group = groups[digest]
                group[2] += copies
                if rank < group[0]:
                    group[:2] = rank, doc_id
        return pa.table(
            {"digest": pa.array(groups, pa.binary()),
             "keep_id": pa.array([g[1] for g in groups.values()], pa.int64()),
             "group_size": pa.array([g[2] for g in groups.values()], pa.int64())}
        )

    arrivals = digests.select("doc_id", "digest", "n_chars").mapInArrow(
        _combined, "digest binary, n_chars long, doc_id long, copies long"
    )
    return _bucketed(arrivals, buckets).groupBy("bucket").applyInArrow(fold, "digest binary, keep_id long, group_size long")


def mark_copies(docs: DataFrame, bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """Every row of ``docs`` with the row that stays for it.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Null and
    empty texts equal texts of blanks only. Rows that repeat an id are copies like
    others, and all rows that carry the id that stays count as kept. Other columns
    are ignored; an empty table gives no rows.
    """
    digests = written(digest_documents(docs), "digests")
    groups = group_copies(digests, bucket_digests)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """A new index of the distinct ``digests``: one row per bucket with its filter and live digests."""
    nothing = digests.sparkSession.createDataFrame([], INDEX)
    return update_index(nothing, digests, digests.limit(0), buckets)


def update_index(index: DataFrame, inserted: DataFrame, deleted: DataFrame, buckets: int) -> DataFrame:
    """``index`` after inserting and then deleting digests; ``buckets`` is the number it was built with."""
    changes = inserted.select("digest", F.lit(True).alias("add")).union(deleted.select("digest", F.lit(False).alias("add")))
    changes = _bucketed(changes.where("digest is not null").distinct(), buckets)

    def apply(old: pa.Table, new: pa.Table) -> pa.Table:
        bucket = DigestBucket()
        if old.num_rows:
            data = old.column("digests")[0].as_py()
            bucket = DigestBucket((data[i : i + 32] for i in range(0, len(data), 32)), old.column("cells")[0].as_py())
        for add in (True, False):
            for digest in new.filter(pc.equal(new.column("add"), add)).column("digest").to_pylist():
                (bucket.insert if add else bucket.delete)(digest)
        number = (old if old.num_rows else new).column("bucket")[0].as_py()
        return pa.table(
            {"bucket": pa.array([number], pa.int32()), "cells": pa.array([bucket.cells.tobytes()], pa.binary()),
             "digests": pa.array([b"".join(sorted(bucket.live))], pa.binary())}
        )

    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInArrow(apply, INDEX)
