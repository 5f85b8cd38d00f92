"""Packing documents into training sequences of a fixed number of tokens, with as few sequences as possible.

Which documents share a sequence depends only on their lengths, and there are at
most ``capacity`` lengths. So a packing is planned over the number of pieces of each
length, however many documents there are. Every task packs its own pieces, some
megabytes of text at a time, and keeps the sequences that came out full. The few pieces
left over are packed together, by a plan for all of them. Their ids alone are shuffled.

The plan is best-two-fit: a sequence is filled greedily with the longest pieces
that fit; then its smallest piece is exchanged for two unpacked ones that fill
the widened gap more tightly, as long as such a pair exists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices
from spikewatch.llm.byte_tokens import encode_texts
from spikewatch.llm.tables import written
from spikewatch.operators.listing import with_places

CAPACITY = 2048
END_ID = 0

#: Sequences that one task can fill by itself are numbered from its own number times this.
_PER_TASK = 1 << 33

PLACES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; a document's ids end with ``end_id``.

    Only longer documents are cut; their first piece takes the remainder and the
    others are full. A null text counts as empty. ``tokenizer`` is the path of a
    byte-level BPE tokenizer's JSON, read on the driver. Pieces that fill sequences with
    others of the same task have their place; those left over have a null ``sequence_id``.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() * _PER_TASK
        for batch in text_slices(batches):
            offsets, ids = encode_texts(batch.column("text"), definition)
            # An end behind each text's ids.
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            totals = np.diff(offsets)
            n_pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            head = (totals - (n_pieces - 1) * capacity)[row]
            start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
            length = np.where(piece == 0, head, capacity)
            # The pieces follow each other as the ids do.
            edges = pa.py_buffer(4 * np.append(offsets[row] + start, offsets[-1]).astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, edges, pa.py_buffer(ids)])
            lengths, counts = np.unique(length, return_counts=True)
            plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity)
            nth = np.empty(len(row), np.int64)
            nth[np.argsort(length, kind="stable")] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            sequence, offset = planned_places(plan, length, nth)
            open_ones = np.bincount(sequence, length)[sequence] < capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), data, pa.array(next_sequence + sequence, mask=open_ones), pa.array(offset, mask=open_ones)],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )
            next_sequence += len(row)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PLACES)


def fill_sequence(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one sequence, taken from ``left`` (pieces left of each length, at least one)."""
    left = left.copy()
    lengths = np.arange(len(left))
    taken, gap = [], capacity
    largest = int(np.flatnonzero(left)[-1])
    while largest:
        taken.append(largest)
        left[largest] -= 1
        gap -= largest
        fits = np.flatnonzero(left[: gap + 1])
        largest = int(fits[-1]) if len(fits) else 0
    while gap and len(taken) > 1:
        smallest = min(taken)
        room = gap + smallest
        # The longest piece left that is no longer than each length, and with it the tightest pair.
        up_to = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        a = np.flatnonzero(left[:room])
        b = up_to[room - a]
        alone = (b == a) & (left[a] < 2)
        b[alone] = up_to[a[alone] - 1]
        pair = np.where(b > 0, a + b, 0)
        if not len(pair) or pair.max() <= smallest:
            break
        best = int(pair.argmax())
        taken.remove(smallest)
        left[smallest] += 1
        for x in (int(a[best]), int(b[best])):
            taken.append(x)
            left[x] -= 1
        gap = room - int(pair[best])
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """The packing of ``counts[length]`` pieces of each length, as runs of equal sequences.

    One row ``(length, first, per, sequence, offset)`` for each length in a run:
    the pieces of that length from number ``first`` on go into the sequences from
    ``sequence`` on, ``per`` of them side by side from ``offset``. A run repeats
    its sequence until some length is used up to less than it needs, which halves
    what is left of that length at least; so the number of runs is bounded by the
    capacity, not by the number of pieces.
    """
    left, used = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rows, sequence = [], 0
    while left.any():
        taken = Counter(fill_sequence(left, capacity))
        times = min(int(left[x]) // n for x, n in taken.items())
        offset = 0
        for length, per in sorted(taken.items(), reverse=True):
            rows.append((length, used[length], per, sequence, offset))
            offset += length * per
            used[length] += times * per
            left[length] -= times * per
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def planned_places(plan: np.ndarray, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of pieces by their length and their number among those of that length."""
    # One sorted key for (length, number): the run of a piece is the last that starts at or before it.
    span = int(max(plan[:, 1].max(initial=0), nth.max(initial=0))) + 1
    run = np.searchsorted(plan[:, 0] * span + plan[:, 1], length * span + nth, side="right") - 1
    _, first, per, sequence, offset = plan[run].T
    copy, side = np.divmod(nth - first, per)
    return sequence + copy, offset + side * length


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Places every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: where it starts in its document, its length, its ids
    (little-endian, unsigned 32-bit), its sequence and its place there. The ids of a
    sequence's pieces, joined by ``offset``, are the sequence. Sequences have no gaps. Null
    and empty texts give a piece with the end id alone; repeated rows are packed as often as
    they occur; null ids stay null; an empty table gives no rows; other columns are ignored.
    """
    pieces = written(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    left = pieces.where("sequence_id is null").drop("sequence_id", "offset")
    counts = {r["length"]: r["n"] for r in left.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            sequence, offset = planned_places(plan, length, nth)
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(-1 - sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"]
            )

    by_document = [F.col("doc_id").asc(), F.col("piece").asc(), F.xxhash64("ids").asc()]
    numbered = with_places(left, by_document, "nth", ["length"])
    return pieces.where("sequence_id is not null").unionByName(numbered.mapInArrow(place, PLACES))
