import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm import bpe_tree


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return tokenizers_dir + "/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def enc(ranks):
    with open(ranks, "rb") as f:
        return bpe_tree.encoding(f.read())


BITS = ["a", "b ", "  ", "\n", "\t", " ", "12", "'s", "'", "é", ".", " ", "　", "x", "日本", "\x1c", "\x85", "zz", "!!", "🙂"]


@pytest.mark.parametrize("leaf", [1, 3, 8])
def test_tree_equals_direct_encoding(enc, leaf):
    rng = random.Random(leaf)
    for _ in range(3000):
        text = "".join(rng.choice(BITS) for _ in range(rng.randint(0, 40)))
        assert bpe_tree.encode(enc, text, leaf) == enc.encode_ordinary(text), text


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80))
def test_any_text_round_trips(enc, text):
    ids = bpe_tree.encode(enc, text, 4)
    assert ids == enc.encode_ordinary(text)
    assert bpe_tree.decode(enc, ids, 3) == text.encode()


def test_documents(docs_of, ranks, enc):
    long = "wort" * 30_000 + " und " + "ein langer Text, " * 3000
    rows = [(1, "Hello  there\n\n world"), (2, None), (3, ""), (None, "no id"), (1, "Hello  there\n\n world"), (4, long)]
    out = bpe_tree.decode_documents(bpe_tree.encode_documents(docs_of(rows), ranks), ranks).collect()
    want = [(i, enc.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.n_tokens == len(r.ids) // 4 for r in out)
    assert hashlib.sha256(long.encode()).digest() in {hashlib.sha256(r.decoded).digest() for r in out}
    assert bpe_tree.encode_documents(docs_of([]), ranks).collect() == []
