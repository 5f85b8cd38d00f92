"""Token ids of many texts at once, with each distinct word encoded a single time.

A byte-level BPE tokenizer first splits a text by a pattern in which a space
belongs to the word after it, and merges bytes only inside the parts. A text may
therefore be cut before any space that follows a non-blank character without
changing its ids. Texts are cut there, equal parts are encoded once, and the ids
are put together again by position.

Parts are merged by the ranks of the tokenizer's own merges with ``tiktoken``, which takes
a quarter of the time; what can't be cut into such parts goes through the tokenizer.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from spikewatch.llm.bpe_tree import SPLIT_PATTERN

#: A space behind a blank: such texts are encoded whole.
_BLANK_BEFORE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
#: Parts encoded in one call.
_JOINED = 2_000
#: Longer parts, in characters, go to the tokenizer, whose time doesn't grow with their square.
_LONG_PART = 1_000


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """A text's ids alone: what else the tokenizer returns takes a hundred times their memory, so it goes at once."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@lru_cache(maxsize=2)
def _merger(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer's merges as ranks, and the id of each rank."""
    model = json.loads(definition)["model"]
    # Printable characters stand for their own bytes, those from U+0100 on for the others in order.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    tokens = list(byte_of)
    tokens += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ranks = {bytes(byte_of[c] for c in token): rank for rank, token in reversed(list(enumerate(tokens)))}
    merges = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return merges, np.array([model["vocab"][token] for token in tokens], np.uint32)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and the length in bytes of each of its tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)  # one printable character stands for each byte
    return tokenizer, sizes


def _encode_parts(definition: str, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(tokens per part, all ids) of parts that each start with a space.

    Parts are encoded as one text and told apart again by their length in bytes,
    except long ones and those ending in a blank, which would join with the next space.
    """
    (tokenizer, sizes), (merges, id_of) = _loaded(definition), _merger(definition)
    counts = np.zeros(len(parts), np.int64)
    closed = np.fromiter((len(p) <= _LONG_PART and not p[-1].isspace() for p in parts), bool, len(parts))
    open_ids = {int(i): _ids(tokenizer, parts[i]) for i in np.flatnonzero(~closed)}
    where = np.flatnonzero(closed)
    flat = []
    for first in range(0, len(where), _JOINED):
        group = where[first : first + _JOINED]
        ids = id_of[merges.encode_ordinary("".join([parts[i] for i in group]))]
        ends = np.cumsum([len(parts[i].encode()) for i in group])
        stops = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")
        counts[group] = np.diff(stops, prepend=0)
        flat.append(ids)
    for i, ids in open_ids.items():
        counts[i] = len(ids)
    out = np.empty(int(counts.sum()), np.uint32)
    starts = np.cumsum(counts) - counts
    out[np.repeat(closed, counts)] = np.concatenate(flat) if flat else []
    for i, ids in open_ids.items():
        out[starts[i] : starts[i] + len(ids)] = ids
    return counts, out


def encode_texts(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids): text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``. ``definition`` is the tokenizer's JSON.

    Special tokens are neither added nor recognised; a null text has no ids.
    """
    tokenizer, _ = _loaded(definition)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    odd = pc.match_substring_regex(texts, _BLANK_BEFORE_SPACE).to_numpy(zero_copy_only=False)
    plain = pc.if_else(pa.array(odd), "", texts)
    split = pc.split_pattern(plain, " ")
    coded = pc.dictionary_encode(split.values)
    words = coded.dictionary.to_pylist()
    index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = split.offsets.to_numpy().astype(np.int64)
    first = bounds[:-1]  # the first part of a text has no space before it: it is encoded as it stands
    openers, which = np.unique(index[first], return_inverse=True)
    counts, ids = _encode_parts(definition, [" " + w for w in words])
    apart = [words[i] for i in openers] + texts.filter(pa.array(odd)).to_pylist()
    alone = [_ids(tokenizer, x) for x in apart]
    counts = np.concatenate([counts, np.array([len(x) for x in alone], np.int64)])
    index[first] = len(words) + which
    index[first[odd]] = len(words) + len(openers) + np.arange(odd.sum())
    table = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(np.concatenate([ids, *alone])))
    all_ids = table.take(pa.array(index)).flatten().to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(counts[index])])[bounds], all_ids
