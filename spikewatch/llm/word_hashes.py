"""Words of many texts at once: letters A to Z lower-cased, runs of characters other than U+0020 and U+0009 to U+000D."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(offsets, codes, dictionary)``: text ``i`` has the words ``dictionary[codes[offsets[i]:offsets[i + 1]]]``.

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.ascii_split_whitespace(texts)
    # Lower-casing the new array of words, since that of a slice reads from a wrong place.
    coded = pc.dictionary_encode(pc.ascii_lower(split.values))
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Blanks at the ends of a text leave empty words.
    full = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(full)])[split.offsets.to_numpy()]
    return offsets, codes[full], coded.dictionary


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: the 64-bit hashes of each text's words."""
    offsets, codes, dictionary = coded_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, dictionary.to_pylist()), np.uint64, len(dictionary))
    return offsets, hashes[codes]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
