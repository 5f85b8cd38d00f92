import random

from spikewatch.llm import line_dedup as L


def test_all_but_the_first_copy_of_each_passage_go(docs_of):
    rng = random.Random(8)
    passages = [[f"shared {p} line {i} é" for i in range(30)] for p in range(3)]
    rows, want, seen = [], {}, set()
    for d in range(60):
        lines = [f"own {d} {i}" for i in range(rng.randint(0, 9))]
        at, which = rng.randint(0, len(lines)), rng.randint(0, 3)
        passage = passages[which] if which < 3 else []
        rows.append((d, "\n".join(lines[:at] + passage + lines[at:])))
        want[d] = "\n".join(lines) if which in seen else rows[-1][1]
        seen.add(which)
    out = {r.doc_id: r.text for r in L.drop_repeated_passages(docs_of(rows).repartition(3)).collect()}
    assert out == want


def test_lines_from_several_documents_are_no_passage(docs_of):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(20)) for x in "pqrs")
    rows = [(1, f"k\n{a}\n{b}\nx"), (2, f"y\n{b}\n{c}\nz"), (3, f"v\n{c}\n{d}"), (4, f"{a}\n{b}\n{c}\n{d}"), (5, f"{a}\n{b}\n{c}\n{d}")]
    out = {r.doc_id: r.text for r in L.drop_repeated_passages(docs_of(rows)).collect()}
    assert out[4] == rows[3][1] and out[5] == ""


def test_short_passages_go_whole(docs_of):
    rows, want = [], {}
    for n in range(2, 9):
        for copy in range(12):
            passage = [" ".join(f"p{n}c{i}w{k}" for k in range(60 // n + 1)) for i in range(n)]
            before, after = [f"own {n} {copy} {i}" for i in range(copy % 4)], [f"end {n} {copy} {i}" for i in range(copy % 3)]
            doc_id = 100 * n + copy
            rows.append((doc_id, "\n".join(before + passage + after)))
            want[doc_id] = rows[-1][1] if copy == 0 else "\n".join(before + after)
    out = {r.doc_id: r.text for r in L.drop_repeated_passages(docs_of(rows).repartition(3)).collect()}
    assert out == want


def test_runs_below_fifty_words_are_no_passages():
    pairs = [(4, 20, 20, 1, 8), (5, 20, 10, 1, 9), (7, 30, 19, 1, 11), (0, 1, 49, 2, 3)]
    assert L.long_runs(pairs) == [0, 1, 4, 5, 6]
    elsewhere = [(4, 20, 20, 1, 8), (5, 20, 10, 3, 9)]
    assert L.long_runs(elsewhere) == []


def test_long_line_goes_alone(docs_of):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\nd\n{passage}"), (3, "a\nshort line"), (4, "x\nshort line")]
    out = {r.doc_id: r.text for r in L.drop_repeated_passages(docs_of(rows)).collect()}
    assert out == {1: rows[0][1], 2: "c\nd", 3: rows[2][1], 4: rows[3][1]}


def test_odd_rows(docs_of):
    text = "\n".join(f"line {i}" for i in range(9))
    rows = [(1, None), (2, ""), (None, text), (3, text), (3, text), (4, "\n\n\n"), (5, "\n\n\n")]
    out = L.drop_repeated_passages(docs_of(rows))
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)
    assert [t for i, t in got if i == 3] == [text, text]
    assert next(t for i, t in got if i is None) != text
    assert [r for r in got if r[0] in (1, 2, 4, 5)] == [(1, None), (2, ""), (4, "\n\n\n"), (5, "\n\n\n")]
    assert out.columns == docs_of(rows).columns
    assert L.drop_repeated_passages(docs_of([])).collect() == []


def test_texts_of_one_id_are_told_apart_by_a_short_key(spark):
    passage = "\n".join(" ".join(f"w{i}x{j}" for j in range(20)) for i in range(4))
    docs = spark.createDataFrame([(1, passage), (2, "own first line\n" + passage), (2, "other text")], "doc_id long, text string")
    cuts = L.repeated_lines(docs)
    # Every chunk and pair of lines carries the key through the shuffles.
    assert dict(cuts.dtypes)["text_key"] == "bigint"
    assert [(r.doc_id, sorted(r.lines)) for r in cuts.collect()] == [(2, [1, 2, 3, 4])]
    assert sorted(r.text for r in L.drop_repeated_passages(docs).collect()) == sorted([passage, "own first line", "other text"])
