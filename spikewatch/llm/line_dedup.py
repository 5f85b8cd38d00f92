"""Removing passages of several lines that documents share.

Lines are hashed, and a rolling hash over neighbouring line hashes decides where a
chunk ends. Borders follow from the lines around them, so a passage is cut alike
wherever it stands. Chunks that occur more than once are compared byte by byte;
the first occurrence stays and the others go. A line of ``LONG_LINE`` words is a
chunk of its own, since it is a passage by itself.

A chunk at the edge of a passage also holds lines around it, which differ between
documents. So pairs of neighbouring lines are looked up as well: where the pairs of a run
of lines first stood one after the other in one document, and the run has ``LONG_LINE``
words or more, all of its lines go. Pairs are told apart by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices

#: One line in so many ends a chunk, from a chunk's second line on.
MEAN_LINES = 3
#: Words of a line, or of a run of lines, that is a passage by itself.
LONG_LINE = 50

#: Chunks, and pairs of neighbouring lines: those have no body, but the number of words of both lines.
CHUNKS = "doc_id long, text_key long, first_line int, n_lines int, digest binary, body string, words int, next_words int"


def is_long(line: str, long_line: int = LONG_LINE) -> bool:
    return line.count(" ") >= long_line - 1 and len(line.split()) >= long_line


def chunk_borders(lines: list[str], mean_lines: int = MEAN_LINES, long_line: int = LONG_LINE) -> list[tuple[int, int]]:
    """Chunks that may be shared passages, as ``(first line, number of lines)``.

    Chunks of one short line are left out.
    """
    out, first, before = [], 0, 0
    long = [is_long(x, long_line) for x in lines]
    for i, line in enumerate(lines):
        now = xxhash.xxh3_64_intdigest(line)
        border = i > first and (now * 31 + before) % (1 << 64) // 7 % mean_lines == 0
        before = now
        if border or i + 1 == len(lines) or long[i] or long[i + 1]:
            if i > first or long[i]:
                out.append((first, i + 1 - first))
            first = i + 1
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = []
        for doc_id, key, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text")]):
            lines = text.split("\n")
            for first, n in chunk_borders(lines):
                body = "\n".join(lines[first : first + n])
                if body and not body.isspace():
                    rows.append((doc_id, key, first, n, xxhash.xxh3_128_digest(body), body, None, None))
            words, long = [len(x.split()) for x in lines], [is_long(x) for x in lines]
            for i in range(len(lines) - 1):
                # Two long lines are passages already, and either makes a run long enough by itself.
                if not (long[i] and long[i + 1]):
                    pair = xxhash.xxh3_128_digest(f"{lines[i]}\n{lines[i + 1]}", seed=1)  # other than a chunk's
                    rows.append((doc_id, key, i, 2, pair, None, words[i], words[i + 1]))
        columns = list(zip(*rows)) or [[]] * 8
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["doc_id", "text_key", "first_line", "n_lines", "digest", "body", "words", "next_words"],
        )


def long_runs(pairs: list[tuple], long_line: int = LONG_LINE) -> list[int]:
    """The lines of all runs of ``long_line`` words or more that ``pairs`` make up.

    A pair is ``(first line, words of both lines, text and line where it first stood)``. A
    run goes on only while its pairs also follow each other in that text.
    """
    out, run, total, expected = [], [], 0, None
    for i, first, second, text, line in sorted(pairs):
        if not run or run[-1] != i or (text, line) != expected:
            out += run if total >= long_line else []
            run, total = [i], first
        run.append(i + 1)
        total += second
        expected = (text, line + 1)
    return sorted({*out, *(run if total >= long_line else [])})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [long_runs([tuple(p.values()) for p in pairs]) for pairs in batch.column("pairs").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(lines, pa.list_(pa.int32()))], names=["doc_id", "text_key", "chunks", "lines"]
        )


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    return docs.withColumn(name, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: ``doc_id``, ``text_key`` (a 64-bit hash that tells texts of one ``doc_id`` apart) and ``lines``, numbers from 0.

    Of equal chunks or pairs, the one in the smallest ``doc_id`` (null last) stays, then the first in the text.
    """
    texts = _keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null"), "text_key")
    chunks = texts.mapInArrow(_chunks, CHUNKS)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "first_line")
    repeated = (
        chunks.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(place).alias("kept"), F.min("body").alias("a"), F.max("body").alias("b"))
        .where("n > 1 and a <=> b")
        .select("digest", "kept")
    )
    gone = chunks.drop("body").join(repeated, "digest").where(place != F.col("kept"))
    lines = F.when(F.col("words").isNull(), F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1))
    origin = F.xxhash64("kept.doc_id", "kept.text_key")
    pair = F.when(F.col("words").isNotNull(), F.struct("first_line", "words", "next_words", origin.alias("text"), F.col("kept.first_line").alias("line")))
    # Sets, since a document may be stored any number of times.
    by_text = gone.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_set(lines)).alias("chunks"), F.collect_set(pair).alias("pairs")
    )
    return by_text.mapInArrow(_passages, "doc_id long, text_key long, chunks array<int>, lines array<int>").select(
        "doc_id", "text_key", F.array_union("chunks", "lines").alias("lines")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, repeated passages removed from ``text``.

    A text may become empty. Null texts stay null. Rows that agree in ``doc_id`` and
    ``text`` are one document stored twice, and keep or lose the same lines.
    """
    key, cut = "text__key", "text__cut"
    cuts = repeated_lines(docs).select(F.col("doc_id").alias("cut__id"), F.col("text_key").alias("cut__key"), F.col("lines").alias(cut))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("cut__id")) & (F.col(key) == F.col("cut__key"))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut))
    joined = _keyed(docs, key).join(cuts, same, "left").select(
        *docs.columns,
        cut,
        F.inline(F.array(F.struct(lines.alias("text__lines"), F.when(F.col(cut).isNotNull(), left).alias("text__left")))),
    )
    kept = F.array_join(F.transform("text__left", lambda i: F.get("text__lines", i)), "\n")
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
