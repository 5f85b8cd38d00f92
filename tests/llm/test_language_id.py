import random

import numpy as np

from spikewatch.llm import language_id as L

SYLLABLES = {
    "aa": ["the", "ing", "er", "on", "and", "st"],
    "bb": ["sch", "ung", "ein", "ü", "ver", "ch"],
    "cc": ["ción", "que", "os", "ar", "ñ", "ll"],
}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(8, 80)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = L.learn_prototypes(docs.where("doc_id < 200"))
    assert list(prototypes) == sorted(SYLLABLES)
    out = L.identify(docs.where("doc_id >= 200"), prototypes).collect()
    assert len(out) == 100
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in out]) >= 0.99
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(docs_of):
    rows = [(1, None), (2, ""), (3, "12 - 34 !"), (None, "the thing"), (4, "日本語 の テキスト"), (4, "the thing"), (5, "x" * 300_000)]
    docs = docs_of(rows)
    out = L.identify(docs, L.learn_prototypes(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in out) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en")]
    assert all(r.score == 0 for r in out if r.lang_pred == "und")
    assert {r.lang_pred for r in L.identify(docs, {}).collect()} == {"und"}
    assert L.learn_prototypes(docs.limit(0)) == {}
    assert L.identify(docs.limit(0), {}).collect() == []


def test_profile_follows_the_definition():
    letters = L._letter_vectors(np.array([32, ord("a"), ord("b")]), 128).astype(int)
    edge, a, b = letters
    want = np.roll(edge, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * edge
    assert np.allclose(L.profiles(["-Ab-"], 128)[0], want / np.linalg.norm(want), atol=1e-6)
