"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of its
letters: the first rotated by two places, the second by one, multiplied
elementwise. The vectors of all trigrams of a text are bundled (added) into its
profile, and the profiles of a language's texts into the language's prototype. A
text gets the language whose prototype has the highest cosine with its profile.
Trigrams stay within words, whose ends count as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.batches import text_slices
from spikewatch.llm.word_hashes import mix

DIMENSIONS = 1024
UNKNOWN = "und"

_EDGE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """One row of +1 and -1 for each code point, the same everywhere."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(dimensions // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def _trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """The bound vectors of trigrams given as three code points of 21 bits each."""
    parts = np.stack([trigrams >> 42, (trigrams >> 21) & 0x1FFFFF, trigrams & 0x1FFFFF])
    letters, index = np.unique(parts, return_inverse=True)
    first, second, third = index.reshape(parts.shape)
    table = _letter_vectors(letters, dimensions)
    return (np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]).astype(np.float32)


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The profile of each text as a unit vector; zeros for a text without letters."""
    found = []
    for text in texts:
        points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points = np.where(_letters()[points], points, _EDGE)
        points = points[np.concatenate([[True], (points[1:] != _EDGE) | (points[:-1] != _EDGE)])]
        grams = (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]
        found.append(np.unique(grams[points[1:-1] != _EDGE], return_counts=True))
    trigrams = np.unique(np.concatenate([g for g, _ in found])) if found else np.zeros(0, np.int64)
    vectors = _trigram_vectors(trigrams, dimensions)
    out = np.zeros((len(texts), dimensions), np.float32)
    for i, (grams, counts) in enumerate(found):
        if len(grams):
            out[i] = counts.astype(np.float32) @ vectors[np.searchsorted(trigrams, grams)]
            out[i] /= np.linalg.norm(out[i]) or 1
    return out


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector for each ``lang`` of ``docs``, from all texts that have one.

    Every batch adds up its profiles by language before anything is shuffled. The
    driver gets one vector per language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            made = profiles(batch.column("text").to_pylist(), dimensions)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                total = made[langs == lang].sum(axis=0, dtype=np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(total)],
                    names=["lang", "place", "value"],
                )

    labelled = docs.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    sums = labelled.mapInArrow(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():
        out.setdefault(r["lang"], np.zeros(dimensions))[r["place"]] = r["value"]
    return {lang: v / norm for lang, v in sorted(out.items()) if (norm := np.linalg.norm(v))}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 if negative) of every row.

    Null texts and texts without a letter, and all texts if there are no prototypes,
    are ``und`` with a score of 0. Of equally close languages, the first by name wins.
    Other columns are ignored; an empty table gives no rows.
    """
    langs = np.array([*prototypes, UNKNOWN], object)
    dimensions = len(next(iter(prototypes.values()))) if prototypes else 64
    table = np.stack([*prototypes.values(), np.zeros(dimensions)]).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            made = profiles(batch.column("text").to_pylist(), dimensions)
            cosines = made @ table.T
            best = np.where(made.any(axis=1), cosines[:, : max(len(langs) - 1, 1)].argmax(axis=1), len(langs) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
