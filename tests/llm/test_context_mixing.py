import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spikewatch.llm import context_mixing as M
from spikewatch.llm.word_hashes import coded_words


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


@pytest.fixture(scope="module")
def scored(docs_of):
    rng = random.Random(3)
    syllables = ["th", "ing", "er", "on", "and", "st", "re", "É", "en"]
    rows = [(i, " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(0, 90))).title()) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " \n"), (None, "The Ering"), (3, rows[3][1]), (903, "𝔘nseen x" * 500)]
    return rows, M.score_documents(docs_of(rows).repartition(3), "doc_id % 5 = 2", 5_000).collect()


def test_unigrams_equal_brute_force(scored):
    rows, out = scored
    seen = Counter(t for i, text in rows if i is None or i % 5 != 2 for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    want = Counter()
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in t)
        want[i, i is not None and i % 5 == 2, len(t), sum(seen[x] > 0 for x in t), n, round(base, 6)] += 1
    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in out) == want


def test_scores_are_finite_and_held_out_texts_cost_few_bits(scored):
    _, out = scored
    assert all(math.isfinite(r.score) and r.score < 0 for r in out)
    # Letters alone cost about 3 bits each here; syllables about 1.2.
    assert np.mean([r.bits_per_byte for r in out if r.held_out and r.n_tokens > 9 and r.doc_id < 900]) < 2


def test_model_beats_unigrams_on_held_out_documents(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    base, score = M.score_documents(docs, "doc_id % 7 = 2").where("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    assert score > base


def test_words_of_a_slice():
    texts = pa.array(["ÉA b", None, "Über  ALLES ist\n", "", " x\x0bX "])
    for start in range(5):
        offsets, codes, words = coded_words(texts.slice(start))
        got = [words.take(pa.array(codes[a:b])).to_pylist() for a, b in zip(offsets, offsets[1:])]
        assert got == [["Éa", "b"], [], ["Über", "alles", "ist"], [], ["x", "x"]][start:]


def test_spelling_is_a_distribution():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 5, (M.ORDERS, 1 << M.TABLE_BITS, 2)).astype(np.float32)
    weights = rng.normal(0.3, 0.2, (M.ORDERS + 1, 8, M.ORDERS)).astype(np.float32)
    refined = rng.uniform(0.1, 0.9, (8, M._LEVELS)).astype(np.float32)
    model = M.Speller(counts, weights, refined)
    # The 128 one-byte words, the empty word, and all that goes on after them, add up to 1.
    first = 10 ** M.spell(model, [""] + [chr(i) for i in range(1, 128) if i != 10])
    assert 0 < first.sum() < 1


def test_empty_table(docs_of):
    assert M.score_documents(docs_of([]), "false").collect() == []


def plain_mixer(seen, group, kind, behind, learn):
    """The group mixer one bit after the other, for words of one step."""
    weights, out = {}, []
    for g, k, c, own in zip(group, kind, behind, learn):
        total = 1.0
        for depth in range(M.DEPTH):
            bit, low = g >> (M.DEPTH - 1 - depth) & 1, M.DEPTH - depth
            first, half = (g >> low) << low, 1 << (low - 1)
            logits = []
            for rows in (seen[: M.KINDS].sum(axis=0), seen[k], seen[M.KINDS + c]):
                zeros = rows[first : first + half].sum() - (own and not bit)
                ones = rows[first + half : first + 2 * half].sum() - (own and bit)
                logits.append(math.log((ones + 0.4) / (zeros + 0.4)))
            mixed = sum(w * x for w, x in zip((0.1, 0.6, 0.3), logits))
            level = min(max(round(mixed * 2), -16), 16) / 2
            one = (1 / (1 + math.exp(-mixed)) + 1 / (1 + math.exp(-level))) / 2
            total *= one if bit else 1 - one
        out.append(total)
    return out


@pytest.fixture(scope="module")
def seen_groups():
    rng = np.random.default_rng(4)
    return rng.poisson(rng.gamma(0.05, 10, (1, 1 << M.DEPTH)).repeat(M.KINDS + M.CLASSES, axis=0)).astype(np.int32)


def test_mixed_bits_equal_plain_ones(seen_groups):
    rng = np.random.default_rng(5)
    kind, behind = rng.integers(0, M.KINDS, 60), rng.integers(0, M.CLASSES, 60)
    group = np.array([rng.choice(np.flatnonzero((seen_groups[k] > 0) & (seen_groups[M.KINDS + c] > 0))) for k, c in zip(kind, behind)])
    learn = rng.random(60) < 0.5
    got = M.Mixer(seen_groups).chances(group, kind, behind, learn)
    assert got == pytest.approx(plain_mixer(seen_groups, group, kind, behind, learn), rel=1e-3)


def test_group_probabilities_add_up_to_one_and_learning_helps(seen_groups):
    rng = np.random.default_rng(6)
    mixer, every = M.Mixer(seen_groups), np.arange(1 << M.DEPTH)
    n = 200_000
    place = rng.choice(seen_groups.size, n, p=seen_groups.reshape(-1) / seen_groups.sum())
    group, kind, behind = place % len(every), place // len(every) % M.KINDS, rng.integers(0, M.CLASSES, n)
    chances = mixer.chances(group, kind, behind, np.ones(n, bool))
    assert np.log(chances[-50_000:]).mean() > np.log(chances[:8_000]).mean()
    same = np.zeros(len(every), np.int64)
    assert mixer.chances(every, same + 3, same + 9, same > 0).sum() == pytest.approx(1, rel=1e-4)


def test_adapted_word_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    size, begin = 12, [3, 5, 3, 1]
    hashes = np.arange(1, size + 1)
    after, seen = rng.integers(0, size + 1, size), rng.integers(0, 40, size)
    chance = rng.dirichlet(np.ones(size))
    total = 0
    for last in range(size):
        codes, offsets = np.array([*begin, last]), np.array([0, 0, len(begin) + 1])
        total += M._guessed(M._adapted(chance[codes], offsets, codes), offsets, codes, hashes, after, seen)[-1]
    assert total == pytest.approx(1, rel=1e-5)


def test_passages_known_from_other_texts_cost_little(docs_of):
    rng = random.Random(5)
    passages = [" ".join(f"w{rng.randrange(9**9)}" for _ in range(60)) for _ in range(20)]
    rows = [(5 * i + side, p) for i, p in enumerate(passages) for side in (1, 2)]
    out = M.score_documents(docs_of(rows), "doc_id % 5 = 2").where("held_out").collect()
    assert len(out) == 20 and all(r.score > 0.7 * r.base_score for r in out)
