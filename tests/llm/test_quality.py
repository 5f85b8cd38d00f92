import random
import re
from collections import Counter

from pyspark.sql import functions as F

from spikewatch.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed
    )


def test_measures_equal_brute_force(docs_of):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a", "a a a a", "a b c a b c", "x y z  w é🙂|<"]
    texts += [
        "".join(rng.choice(["a", "b", "cd", "ü🙂", "#", "|"]) + rng.choice([" ", "  ", "\n", "\n\n", "\t", "\r\n"]) for _ in range(n))
        for n in [rng.randint(1, 150) for _ in range(120)]
    ]
    texts += ["word%d " * 60 % tuple(range(60))] * 2
    texts += [" ".join(f"w{rng.randrange(200)}" for _ in range(100_000)), "again " * 50_000]
    rows = [*enumerate(texts), (None, "no id")]
    out = quality.measure_documents(docs_of(rows)).collect()
    assert Counter(tuple(r)[:7] for r in out) == Counter((i, *brute(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in out)
    assert quality.measure_documents(docs_of([])).collect() == []


def test_windows_of_the_same_hash_are_told_apart(docs_of, monkeypatch):
    monkeypatch.setattr(quality, "_hash", lambda *parts: F.lit(7).cast("long"))
    texts = ["a b c d e f", "a b c x a b c", "a a a a b", "p q r s p q r t q r s", "ab c d a bc d"]
    rows = docs_of(list(enumerate(texts))).select("doc_id", quality.n_repeat_words(F.col("text")))
    assert dict(map(tuple, rows.collect())) == {i: brute(t)[4] for i, t in enumerate(texts)}


def test_clean_documents_stay_and_bad_ones_go(docs_of):
    clean = " ".join(f"word{i}," for i in range(80)) + "\nThe last line."
    bad = {
        1: "too short",
        2: "buy it now " * 40,
        3: " ".join(f"w{i} |" for i in range(80)),
        4: " ".join("x" * 40 + str(i) for i in range(60)),
        5: " ".join(f"{i * 7919}" for i in range(90)),
        6: " ".join(f"LOUD{i}X" for i in range(80)),
        7: None,
    }
    kept = quality.keep_good(docs_of([(0, clean), (0, clean), *bad.items()]))
    assert [r.doc_id for r in kept.collect()] == [0, 0]
    assert "KIND" in kept.columns


def test_rules_run_by_rejections_per_cost(docs_of):
    text = F.col("text")
    useless = quality.Rule("useless", quality.n_repeat_words(text) < 0)
    useful = quality.Rule("useful", F.length(text) > 3)
    docs = docs_of([(i, "some words " * 20) for i in range(50)])
    assert [r.name for r in quality.order_rules(docs, [useless, useful])] == ["useful", "useless"]
