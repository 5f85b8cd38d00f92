import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spikewatch.llm import packing
from spikewatch.llm.byte_tokens import encode_texts


@pytest.fixture(scope="module")
def tokenizer_file(tokenizers_dir):
    return tokenizers_dir + "/byte_bpe_50k.json"


def reference_ids(tokenizer_file, text):
    t = Tokenizer.from_file(tokenizer_file)
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(tokenizer_file):
    import pyarrow as pa

    rng = random.Random(3)
    bits = ["a", "b ", "  ", "\n", "\t", " ", "12", "'s", "é", ".", " ", "　", "x", "日本", "\x1c", "<|endoftext|>"]
    texts = ["", None, " ", "a  b   c ", "\n x", "x\n"] + [
        "".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(1500)
    ]
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    offsets, ids = encode_texts(pa.array(["another", *texts]).slice(1), definition)
    t = Tokenizer.from_str(definition)
    t.encode_special_tokens = True
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == t.encode(text or "", add_special_tokens=False).ids, text


def test_packed_pieces_rebuild_every_document(docs_of, tokenizer_file):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "éü", "."]) for _ in range(rng.randint(0, 120))) for _ in range(90)]
    texts += [None, "", "word " * 700, texts[0], texts[0]]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, texts[3])]
    capacity = 64
    out = packing.pack_documents(docs_of(rows).repartition(3), tokenizer_file, capacity).collect()
    want = defaultdict(int)
    for i, text in rows:
        ids = np.array(reference_ids(tokenizer_file, text) + [0], "<u4")
        first = (len(ids) - 1) % capacity + 1
        edges = [0, *range(first, len(ids) + 1, capacity)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            want[i, k, a, b - a, ids[a:b].tobytes()] += 1
    got, places = defaultdict(int), defaultdict(list)
    for r in out:
        got[r.doc_id, r.piece, r.start, r.length, bytes(r.ids)] += 1
        places[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(places) <= -(-sum(r.length for r in out) // capacity) + 1


def test_smallest_piece_gives_way_to_a_tighter_pair():
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = 1, 1, 2
    assert sorted(packing.fill_sequence(left, 10)) == [2, 2, 6]


def test_plan_size_does_not_follow_the_number_of_pieces():
    rng = np.random.default_rng(2)
    few = {int(n): int(c) for n, c in zip(range(1, 2049), rng.integers(1, 50, 2048))}
    many = {n: c * 10**6 for n, c in few.items()}
    small, large = packing.plan_sequences(few), packing.plan_sequences(many)
    assert len(large) < 5 * len(small)
    total = sum(n * c for n, c in many.items())
    runs = {(s) for s in large[:, 3]}
    assert len(runs) < 7000 and total > 0


def test_empty_table(docs_of, tokenizer_file):
    assert packing.pack_documents(docs_of([]), tokenizer_file).collect() == []
