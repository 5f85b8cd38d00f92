"""Byte-level BPE encoding and decoding as a reduction over a balanced tree.

Encoded spans of a text form a monoid: two neighbours join by encoding anew only
a window around their border. A split pattern cuts a text into parts that are
merged apart from each other, and it always cuts between a character that is not
blank and a blank behind it. So the window grows on either side until it reaches
such a place (or the end of the span); tokens beyond it cannot change. Texts are
halved down to short leaves, and the ids of the halves are joined on the way up.
Decoding halves the ids, whose bytes simply concatenate.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices

#: Parts that are merged apart: endings, letters, digits, other signs (each with one space before), blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1024
LEAF_IDS = 4096
_WINDOW = 24
_SURE_CUT = re.compile(r"\S[ \n]")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's contents: a base64 token and its rank per line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _cut_before(text: str, start: int, border: int) -> int:
    """The last sure cut in ``text[start:border]``, found in a window that doubles; ``start`` if there is none."""
    size = _WINDOW
    while border - size > start:
        found = [m.end() - 1 for m in _SURE_CUT.finditer(text, border - size, border)]
        if found:
            return found[-1]
        size *= 2
    found = [m.end() - 1 for m in _SURE_CUT.finditer(text, start, border)]
    return found[-1] if found else start


def _cut_after(text: str, border: int, stop: int) -> int:
    """The first sure cut in ``text[border:stop]``, or ``stop``."""
    found = _SURE_CUT.search(text, border, stop)
    return found.end() - 1 if found else stop


def join(enc: tiktoken.Encoding, text: str, border: int, span: tuple[int, int], left: list[int], right: list[int]) -> list[int]:
    """The ids of ``text[span]`` from those of its two sides of ``border``."""
    a, b = _cut_before(text, span[0], border), _cut_after(text, border, span[1])
    n_left, n_right = len(enc.encode_ordinary(text[a:border])), len(enc.encode_ordinary(text[border:b]))
    return left[: len(left) - n_left] + enc.encode_ordinary(text[a:b]) + right[n_right:]


def encode(enc: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS, span: tuple[int, int] | None = None) -> list[int]:
    """The ids of ``text``, equal to ``enc.encode_ordinary(text)``."""
    start, stop = span or (0, len(text))
    if stop - start <= max(leaf, 1):
        return enc.encode_ordinary(text[start:stop])
    border = (start + stop) // 2
    halves = [encode(enc, text, leaf, s) for s in ((start, border), (border, stop))]
    return join(enc, text, border, (start, stop), *halves)


def decode(enc: tiktoken.Encoding, ids: list[int], leaf: int = LEAF_IDS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= max(leaf, 1):
        return enc.decode_bytes(ids)
    half = len(ids) // 2
    return decode(enc, ids[:half], leaf) + decode(enc, ids[half:], leaf)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian, unsigned 32-bit) of every whole text.

    ``ranks`` is the path of a rank file, read on the driver. A null or empty text
    has no ids. Each row is encoded by itself, repeated rows and null ids included;
    other columns are ignored.
    """
    table = _read(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(table, pattern)
        for batch in text_slices(batches):
            ids = [np.array(encode(enc, t or ""), "<u4") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "n_tokens", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encoded`` (as :func:`encode_documents` returns it) with the ``decoded`` bytes of each row's ids."""
    table = _read(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(table, pattern)
        for batch in text_slices(batches, "ids"):
            out = [decode(enc, np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary"
    )
