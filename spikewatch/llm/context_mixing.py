"""A language model of running text by logistic context mixing, scored over a whole corpus.

A text is its words, with A to Z lower-cased, and one end. Each word is coded bit by bit.
Its first bits choose one of 4,096 groups of words: half of them come from the word's last
two letters, half from the whole word. Hashed contexts (none, the kind of text, the word
before) predict each bit from the bits seen behind them in training. The predictions are mixed
in the logistic domain with weights that a gate selects, and the result is refined by how often
such predictions came true. Weights and refinement are learned online from the texts to learn
from, each bit being predicted without its own contribution to the counts. The word within its
group then follows from exact word counts, which grow with the corpus.

New words are spelled. Spelling codes bytes in the same way, with the last 0 to 5 bytes as
contexts.

Last, the model adapts to each text. A share of a word's probability is how often the text
itself has used the word. Each word also names one word that has followed it. How far such a
guess is trusted follows from those that came true before in the text, so passages known from
other texts cost little.

Word counts are shuffled, and a block of texts gets only the counts of its own words. Context
counts live in hashed tables of a fixed size, which may be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spikewatch.llm.batches import text_slices
from spikewatch.llm.tables import written
from spikewatch.llm.word_hashes import coded_words, mix

#: Contexts of 0 to 5 bytes, each with a table of 2 ** TABLE_BITS pairs of counts.
ORDERS = 6
TABLE_BITS = 18
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 16_000_000
#: Bytes of coded words that are scored together.
SCORED_BYTES = 4_000_000
#: Distinct words that one task learns from.
TASK_WORDS = 1_000_000

#: Kinds of text, known by the hash of a text's most frequent word, and classes of words before another.
KINDS = 64
CLASSES = 256
#: Bits that choose a word's group.
DEPTH = 12

#: Share of a word's probability that comes from the text itself, once it is long.
OWN_SHARE = 0.25

# Words whose bits are coded together: few, so that their arrays stay in the processor's cache, or many, to
# add them to the tables of counts at once.
_BATCH_WORDS = 4_000
_COUNTED_WORDS = 50_000
_GATES = ORDERS + 1
_LEVELS = 33
_RATE = 0.02
_CHUNK = 1 << 16

_STEP_WORDS = 8_192
_TRUSTS = 8


class Speller(NamedTuple):
    """Context counts (order, slot, bit), mixing weights (gate, bit, order) and refinements (bit, level)."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _bits(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every coded bit: its word, its place in the byte, its value, and its slot in each order's table."""
    data = [w.encode() + b"\n" for w in words]
    sizes = np.array([len(x) for x in data])
    values = np.frombuffer(b"".join(data), np.uint8)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    shifts = np.arange(7, -1, -1)
    bits = (values[:, None] >> shifts) & 1
    # The bits before this one, with a leading 1.
    node = (256 | values[:, None].astype(np.uint64)) >> np.arange(8, 0, -1, dtype=np.uint64)
    slots = np.empty((ORDERS, len(values), 8), np.int32)
    context = np.zeros(len(values), np.uint64)
    for order in range(ORDERS):
        if order:
            behind = np.zeros(len(values), np.uint64)
            behind[order:] = values[:-order].astype(np.uint64) + np.uint64(1)
            behind[place < order] = 0  # before the word
            context = mix(context * np.uint64(257) + behind + np.uint64(1))
        hashed = (context[:, None] ^ (node * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        slots[order] = hashed >> np.uint64(64 - TABLE_BITS)
    return np.repeat(owner, 8), np.tile(np.arange(8), len(values)), bits.reshape(-1), slots.reshape(ORDERS, -1)


def _logit(counts: np.ndarray) -> np.ndarray:
    """What pairs of counts predict; 0 where nothing was seen."""
    return np.log((counts[..., 1] + np.float32(0.2)) / (counts[..., 0] + np.float32(0.2)))


def _inputs_without(counts: np.ndarray, slots: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The predictions of each order as logits, with the bits ``own`` taken out of the counts they are part of."""
    taken = np.stack([1 - own, own], axis=1).astype(np.float32)
    pairs = counts.view(np.uint64).reshape(ORDERS, -1)  # both counts at once
    seen = (np.take(pairs[order], index).view(np.float32).reshape(-1, 2) for order, index in enumerate(slots))
    return np.stack([_logit(np.maximum(s - taken, 0)) for s in seen])


def _gate(logits: np.ndarray) -> np.ndarray:
    """How many orders have an opinion."""
    return np.count_nonzero(logits, axis=0)


def _level(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(logit * 2) + _LEVELS // 2, 0, _LEVELS - 1).astype(np.int64)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -14, 14)))


def spell(model: Speller, words: list[str]) -> np.ndarray:
    """The log10 probability of each word's spelling, its end included."""
    out, table = [], _logit(model.counts)
    for first in range(0, len(words), _BATCH_WORDS):
        part = words[first : first + _BATCH_WORDS]
        owner, place, bit, slots = _bits(part)
        logits = np.stack([table[order][index] for order, index in enumerate(slots)])
        mixed = np.einsum("ob,bo->b", logits, model.weights[_gate(logits), place])
        chance = (_chance(mixed) + model.refined[place, _level(mixed)]) / 2
        out.append(np.bincount(owner, np.log10(np.where(bit, chance, 1 - chance)), len(part)))
    return np.concatenate(out) if out else np.zeros(0)


def _words(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[str]]:
    for batch in batches:
        column = batch.column("word")
        for first in range(0, len(column), size):
            yield column.slice(first, size).to_pylist()


def _parts(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array as rows of ``part`` and ``data``, so that arrays of all tasks can be added up."""
    flat = array.reshape(-1)
    for i in range(0, len(flat), _CHUNK):
        yield pa.RecordBatch.from_arrays([pa.array([i // _CHUNK]), pa.array([flat[i : i + _CHUNK].tobytes()])], names=["part", "data"])


def _summed(parts: DataFrame, dtype: type) -> np.ndarray:
    """The sum of the arrays that tasks returned as :func:`_parts`; as large as one of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, 0.0
        for batch in batches:
            part = batch.column("part")[:1]
            for data in batch.column("data"):
                total = total + np.frombuffer(data.as_buffer(), dtype).astype(np.float64)
        yield pa.RecordBatch.from_arrays([part, pa.array([total.astype(dtype).tobytes()])], names=["part", "data"])

    rows = parts.groupBy("part").applyInArrow(add, "part long, data binary").collect()
    return np.concatenate([np.frombuffer(r["data"], dtype) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(0, dtype)])


def learn_spelling(words: DataFrame, n_words: int) -> Speller:
    """Fits a :class:`Speller` to all distinct ``word`` values of a table (an empty one gives even chances)."""
    counts = np.zeros((ORDERS, 1 << TABLE_BITS, 2), np.float32)
    weights = np.full((_GATES, 8, ORDERS), 1 / ORDERS, np.float32)
    refined = np.tile(_chance((np.arange(_LEVELS) - _LEVELS // 2) / 2), (8, 1)).astype(np.float32)
    if not n_words:
        return Speller(counts, weights, refined)
    dealt = words.select("word").repartition(n_words // TASK_WORDS + 1, "word")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ORDERS, 2 << TABLE_BITS), np.float32)
        for part in _words(batches, _COUNTED_WORDS):
            _, _, bit, slots = _bits(part)
            for order in range(ORDERS):
                total[order] += np.bincount(2 * slots[order] + bit, minlength=total.shape[1])
        yield from _parts(total)

    counts = _summed(dealt.mapInArrow(count, "part long, data binary"), np.float32).reshape(counts.shape)
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Online learning of the weights, and counts of what came true at each level of the mixed prediction."""
        learned, seen, n = weights.copy(), np.zeros((2, 8, _LEVELS)), 0
        for part in _words(batches, _BATCH_WORDS):
            _, place, bit, slots = _bits(part)
            logits = _inputs_without(shared.value, slots, bit)
            gate = _gate(logits)
            for some in np.array_split(np.arange(len(bit)), max(1, len(bit) // 4096)):
                x, cell = logits[:, some], gate[some] * 8 + place[some]
                mixed = np.einsum("ob,bo->b", x, learned.reshape(-1, ORDERS)[cell])
                cells = (bit[some] * 8 + place[some]) * _LEVELS + _level(mixed)
                seen += np.bincount(cells, minlength=seen.size).reshape(seen.shape)
                error = bit[some] - _chance(mixed)
                size = np.maximum(np.bincount(cell, minlength=_GATES * 8), 1)[:, None]
                step = np.stack([np.bincount(cell, error * row, _GATES * 8) for row in x], axis=1)
                learned += (_RATE * step / np.sqrt(size)).reshape(learned.shape).astype(np.float32)
            n += len(part)
        yield from _parts(np.concatenate([[n], n * learned.reshape(-1), seen.reshape(-1)]))

    sums = _summed(dealt.mapInArrow(adapt, "part long, data binary"), np.float64)
    weights = (sums[1 : 1 + weights.size] / sums[0]).reshape(weights.shape).astype(np.float32)
    shared.destroy()
    zeros, ones = sums[1 + weights.size :].reshape(2, 8, _LEVELS)
    # Levels that were hardly seen stay near the prediction itself.
    refined = ((ones + 8 * refined) / (zeros + ones + 8)).astype(np.float32)
    return Speller(counts, weights, np.clip(refined, 1e-6, 1 - 1e-6))


def _hashes(words: pa.Array) -> np.ndarray:
    """A positive number below 2 ** 31 for each word; its first 6 bits depend on the last two letters alone."""
    parts = (words.slice(i, _CHUNK).to_pylist() for i in range(0, len(words), _CHUNK))
    whole = np.fromiter((xxhash.xxh3_64_intdigest(w) >> 39 for part in parts for w in part), np.int64, len(words))
    ends = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -2))
    forms = np.array([xxhash.xxh3_64_intdigest(e) >> 58 for e in ends.dictionary.to_pylist()], np.int64)
    return forms[ends.indices.to_numpy()] << 25 | whole | 1 if len(words) else whole


def _groups(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (31 - DEPTH)


def _behind(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of the word before each word of some texts; 0 at the start of a text."""
    out = np.zeros(len(hashes), np.int64)
    out[1:] = (hashes[:-1] >> 1) % CLASSES
    out[offsets[:-1][np.diff(offsets) > 0]] = 0
    return out


def _kinds(n_texts: int, text: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The kind of each text, from how often it has each of its words; 0 without words."""
    most = np.zeros(n_texts, np.int64)
    np.maximum.at(most, text, counts * KINDS + (hashes >> 8) % KINDS)
    return most % KINDS


_CODED = pa.schema(
    [
        ("block", pa.int64()), ("place", pa.int32()),
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("size", pa.int64()), ("kind", pa.int32()), ("codes", pa.binary()),
        ("word", pa.string()), ("n", pa.int64()), ("next", pa.int64()),
        ("part", pa.int64()), ("data", pa.binary()),
    ]
)


def _planes(codes: np.ndarray) -> bytes:
    """32-bit codes as all their lowest bytes, then all their second ones and so on, which compresses better."""
    return codes.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).reshape(-1)


def _code(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of three sorts, made in one pass: texts as codes, the words of each block of texts, and group counts.

    Words come with how often they stand in texts to learn from. Groups are counted behind every
    kind of text and every class of words, as :func:`_parts` of one array for the whole task.
    """

    def rows(n: int, /, **columns: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _CODED], schema=_CODED)

    seen = np.zeros((KINDS + CLASSES) << DEPTH, np.int32)
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(text_slices(batches, size=block_bytes)):
        n, block = batch.num_rows, task + number
        offsets, codes, words = coded_words(batch.column("text"))
        hashes = _hashes(words)
        learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        owner, size = np.repeat(np.arange(n), np.diff(offsets)), max(len(words), 1)
        keys, counts = np.unique(owner * size + codes, return_counts=True)
        kind = _kinds(n, keys // size, counts, hashes[keys % size])
        del keys, counts
        taught = learn[owner]
        found = np.bincount(codes[taught], minlength=len(words))
        # Of the words that follow a word in texts to learn from, the one with the largest hash.
        follows = np.flatnonzero((owner[1:] == owner[:-1]) & taught[1:])
        after = np.zeros(len(words), np.int64)
        np.maximum.at(after, codes[follows], hashes[codes[follows + 1]])
        del follows
        group = _groups(hashes)[codes]
        for context in (kind[owner], KINDS + _behind(hashes[codes], offsets)):
            seen += np.bincount(((context << DEPTH) + group)[taught], minlength=len(seen)).astype(np.int32)
        packed = codes.astype(np.int32)
        texts = [_planes(packed[a:b]) for a, b in zip(offsets, offsets[1:])]
        yield rows(
            n, block=np.full(n, block), place=np.arange(n, dtype=np.int32), doc_id=batch.column("doc_id"), held_out=batch.column("held_out"),
            size=pc.binary_length(batch.column("text")).cast(pa.int64()), kind=kind.astype(np.int32), codes=texts,
        )
        for a in range(0, len(words), _CHUNK):
            part = slice(a, min(a + _CHUNK, len(words)))
            span = part.stop - a
            yield rows(
                span, block=np.full(span, block), place=np.arange(a, part.stop, dtype=np.int32),
                word=words.slice(a, span).cast(pa.string()), n=found[part], next=after[part],
            )
    if seen.any():
        for part in _parts(seen):
            yield rows(1, part=part.column("part"), data=part.column("data"))


class Mixer:
    """Predicts the groups of words from hashed contexts, and learns online how far to trust each context."""

    def __init__(self, seen: np.ndarray) -> None:
        """``seen``: how often each group stood behind each context (context, group), kinds of text first."""
        levels = [seen.astype(np.float32)]
        while levels[0].shape[1] > 1:
            levels.insert(0, levels[0].reshape(len(seen), -1, 2).sum(axis=2))
        # Node i has the nodes 2 * i and 2 * i + 1 below it; node 0 is not used.
        tree = np.concatenate([np.zeros((len(seen), 1), np.float32), *levels], axis=1)
        self.counts = np.concatenate([tree, tree[:KINDS].sum(axis=0, keepdims=True)]).reshape(-1, 2)
        self.any = len(seen)
        self.weights = np.tile(np.array([0.1, 0.6, 0.3], np.float32), (_TRUSTS * DEPTH, 1))
        self.slopes = np.full(self.weights.shape, 200.0)
        self.hits = np.stack([1 - _chance(self._middles()), _chance(self._middles())]) * 50

    @staticmethod
    def _middles() -> np.ndarray:
        return np.tile((np.arange(_LEVELS) - _LEVELS // 2) / 2, DEPTH)

    def chances(self, group: np.ndarray, kind: np.ndarray, behind: np.ndarray, learn: np.ndarray) -> np.ndarray:
        """The probability of each word's group. Words marked in ``learn`` are part of the counts, and teach the mixer."""
        out = np.empty(len(group))
        for a in range(0, len(group), _STEP_WORDS):
            part = slice(a, a + _STEP_WORDS)
            out[part] = self._step(group[part], kind[part], behind[part], learn[part])
        return out

    def _step(self, group: np.ndarray, kind: np.ndarray, behind: np.ndarray, learn: np.ndarray) -> np.ndarray:
        depth = np.arange(DEPTH)[:, None]
        path = group + (1 << DEPTH)
        node, bit = path >> (DEPTH - depth), (path >> (DEPTH - 1 - depth)) & 1
        own1 = (bit * learn).astype(np.float32)
        own0 = learn.astype(np.float32) - own1
        logits = []
        for context in (self.any, kind, KINDS + behind):
            pair = np.take(self.counts.view(np.uint64).reshape(-1), (context << DEPTH) + node).view(np.float32).reshape(*node.shape, 2)
            zeros, ones = np.maximum(pair[..., 0] - own0, 0), np.maximum(pair[..., 1] - own1, 0)
            logits.append(np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4))))
        trust = np.minimum(np.log2(zeros + ones + 1) * np.float32(0.5), _TRUSTS - 1).astype(np.int64)
        cell = trust * DEPTH + depth
        mixed = sum(self.weights[:, i][cell] * x for i, x in enumerate(logits))
        chance, level = _chance(mixed), depth * _LEVELS + _level(mixed)
        refined = (chance + (self.hits[1] / self.hits.sum(axis=0)).astype(np.float32)[level]) / 2
        if learn.any():
            cells, size = cell[:, learn].reshape(-1), len(self.weights)
            error, slope = (bit - chance)[:, learn].reshape(-1), (chance * (1 - chance))[:, learn].reshape(-1)
            for i, x in enumerate(logits):
                x = x[:, learn].reshape(-1)
                self.slopes[:, i] += np.bincount(cells, slope * x * x, size)
                self.weights[:, i] += np.bincount(cells, error * x, size) / (len(logits) * self.slopes[:, i])
            self.slopes *= 0.98
            np.maximum(self.slopes, 200, out=self.slopes)
            came = (level + bit * (DEPTH * _LEVELS))[:, learn].reshape(-1)
            self.hits += np.bincount(came, minlength=self.hits.size).reshape(self.hits.shape)
        return np.exp(np.log(np.where(bit, refined, 1 - refined)).sum(axis=0, dtype=np.float64))


def _guessed(chance: np.ndarray, offsets: np.ndarray, codes: np.ndarray, hashes: np.ndarray, after: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The probabilities ``chance`` of words, with what the word before each lets expect.

    Guesses of rare and of frequent words are trusted apart, by how many came true in the text so far.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out = chance.copy()
    behind = codes[:-1]
    made = (text[1:] == text[:-1]) & (after[behind] > 0)
    for gate in (seen[behind] < 2, (seen[behind] >= 2) & (seen[behind] < 20), seen[behind] >= 20):
        place = np.flatnonzero(made & gate) + 1
        hit = hashes[codes[place]] == after[codes[place - 1]]
        first = np.searchsorted(text[place], text[place])
        before = np.cumsum(hit) - hit
        trust = (before - before[first] + 0.1) / (np.arange(len(place)) - first + 1)
        trust = np.minimum(trust, 0.98)
        out[place] = (1 - trust) * chance[place] + trust * hit
    return out


def _adapted(chance: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The probabilities ``chance`` of words after adaptation to what their own text has used before them."""
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(text * (codes.max(initial=0) + 1) + codes, kind="stable")
    first = (np.diff(codes[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0)
    place = np.arange(len(codes))
    before = place - offsets[text]
    used = np.empty(len(codes), np.int64)
    used[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    share = OWN_SHARE * before / (before + 50)
    return (1 - share) * chance + share * used / np.maximum(before, 1)


_SCORED = pa.schema(
    [
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64()),
    ]
)


def _new_words(new: np.ndarray, offsets: np.ndarray, fresh: float) -> np.ndarray:
    """How likely each word of some texts was to be new, from ``fresh`` and the new words before it in its text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    before = np.cumsum(new) - new
    return (before - before[offsets[text]] + 20 * fresh) / (np.arange(len(new)) - offsets[text] + 20)


def score_documents(docs: DataFrame, held_out: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores every whole text with a model learned from the rows where the SQL condition ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (log10 of add-one unigram probabilities),
    ``score`` (the model's log10 probability) and ``bits_per_byte``. Texts learned from are scored with
    word counts that hold them. Null and empty texts
    are an end alone. Repeated rows count and are scored each; other columns are
    ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    flag = F.coalesce(F.expr(held_out), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), flag.alias("held_out"), text.alias("text"))
    coded = written(texts.mapInArrow(lambda batches: _code(batches, block_bytes), from_arrow_schema(_CODED)), "coded")
    # A word has one row in each block that holds it, so one shuffle both adds up its counts and returns them.
    alike = Window.partitionBy("word")
    found = written(
        coded.where("word is not null").select(
            F.col("block").alias("of"), F.col("place").alias("code"), "word",
            F.sum("n").over(alike).alias("n"), F.max("next").over(alike).alias("next"),
            (F.col("block") == F.min("block").over(alike)).alias("first"),
        ),
        "words",
    )
    totals = found.where("first")
    ends = coded.where("codes is not null and not held_out").count()
    n_words, n_distinct, n_once = totals.selectExpr("coalesce(sum(n), 0)", "count_if(n > 0)", "count_if(n = 1)").first()
    n_tokens, n_known = n_words + ends, n_distinct + (ends > 0)
    seen = _summed(coded.where("part is not null").select("part", "data"), np.int32)
    seen = seen.reshape(-1, 1 << DEPTH) if len(seen) else np.zeros((KINDS + CLASSES, 1 << DEPTH), np.int32)
    share = docs.sparkSession.sparkContext.broadcast((learn_spelling(totals.where("n > 0"), n_distinct), seen))
    # A new word is about as likely as a word seen once.
    fresh, end = (n_once + 1) / (n_words + 2), (ends + 1) / (n_tokens + 2)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The table is sorted by word, so a batch holds few distinct ones.
            encoded = pc.dictionary_encode(batch.column("word"))
            codes, words = encoded.indices.to_numpy(), encoded.dictionary
            new = np.zeros(len(words), bool)
            new[codes] = batch.column("n").to_numpy() == 0
            spelled = np.zeros(len(words), np.float32)
            spelled[new] = spell(share.value[0], words.filter(pa.array(new)).to_pylist())
            # A word's hash and that of the word to expect after it share one number, since this table is shuffled.
            hashes = _hashes(words)[codes] << 31 | batch.column("next").to_numpy()
            columns = [batch.column("of"), batch.column("code"), batch.column("n"), pa.array(hashes), pa.array(spelled[codes])]
            yield pa.RecordBatch.from_arrays(columns, names=["of", "code", "n", "hashes", "spelled"])

    replies = found.drop("first").mapInArrow(rate, "of long, code int, n long, hashes long, spelled float")

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        words, texts = words.sort_by("code"), texts.sort_by("place")
        n, hashes, spelled = (words.column(c).to_numpy() for c in ("n", "hashes", "spelled"))
        ids, after = hashes >> 31, hashes & ((1 << 31) - 1)
        mixer = Mixer(share.value[1])
        in_group = share.value[1][:KINDS].sum(axis=0, dtype=np.int64)
        # Of a known word, its share of its group; of a new one, its spelling.
        inner = np.where(n > 0, n / np.maximum(in_group[_groups(ids)], 1), 10 ** np.maximum(spelled.astype(float), -300))
        base = np.log10((n + 1) / (n_tokens + n_known + 1))
        out = []
        for batch in text_slices(texts.combine_chunks().to_batches(), "codes", SCORED_BYTES):
            rows = batch.num_rows
            parts = [_from_planes(x.as_buffer()) for x in batch.column("codes")]
            offsets, codes = np.cumsum([0, *map(len, parts)]), np.concatenate(parts).astype(np.int64)
            owner = np.repeat(np.arange(rows), np.diff(offsets))
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            kind = batch.column("kind").to_numpy().astype(np.int64)
            new = n[codes] == 0
            chance = _new_words(new, offsets, fresh)
            known = np.flatnonzero(~new)
            chance[known] = 1 - chance[known]
            chance[known] *= mixer.chances(_groups(ids[codes[known]]), kind[owner[known]], _behind(ids[codes], offsets)[known], ~held[owner[known]])
            chance = np.maximum(chance * inner[codes], 1e-300)
            chance = _guessed(_adapted(chance, offsets, codes), offsets, codes, ids, after, n)
            tokens = np.diff(offsets) + 1
            # The kind of text is told first; every word also says that the text goes on.
            scores = np.bincount(owner, np.log10(chance), rows) + np.log10(1 - end) * (tokens - 1) + np.log10(end) - np.log10(KINDS) * (tokens > 1)
            size = batch.column("size").to_numpy() + 1
            out.append(
                pa.table(
                    {
                        "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": tokens,
                        "n_known": np.bincount(owner, ~new, rows).astype(np.int64) + (ends > 0), "train_tokens": np.full(rows, n_tokens),
                        "base_score": np.bincount(owner, base[codes], rows) + np.log10((ends + 1) / (n_tokens + n_known + 1)),
                        "score": scores, "bits_per_byte": -scores / np.log10(2) / size,
                    }
                )
            )
        return pa.concat_tables(out) if out else _SCORED.empty_table()

    rows = coded.where("codes is not null").select("block", "place", "doc_id", "held_out", "size", "kind", "codes")
    return rows.groupBy("block").cogroup(replies.groupBy("of")).applyInArrow(score, from_arrow_schema(_SCORED))
