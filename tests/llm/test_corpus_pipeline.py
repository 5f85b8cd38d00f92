import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_takes_effect(spark, docs_of, tokenizers_dir, tmp_path):
    def body(seed):
        return "\n".join(" ".join(f"word{seed}x{line}y{i}" for i in range(12)) + "." for line in range(8))

    shared = "\n".join(" ".join(f"shared{line}z{i}" for i in range(30)) for line in range(12))
    # Made-up credential.
    secret = "password=0123456789abcdef0123"
    near = body(3).replace("word3x0y0", "changed")
    rows = [
        (1, body(1) + "\n" + shared), (2, body(2) + "\n" + shared), (3, body(3)), (4, near + "\n" + near.split("\n")[0]),
        (5, body(5) + " " + secret), (6, "junk | " * 100), (7, None), (8, body(1) + "\n" + shared),
    ]
    docs_of(rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert sorted(out.columns) == sorted(docs.columns)
        assert dict(out.dtypes) == dict(docs.dtypes)
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect()) or name == "quality rules"
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5, 8}
    assert len(kept["line dedup"][2]) < len(rows[1][1]) and kept["line dedup"][1] == rows[0][1]
    assert {1, 2, 3, 5} <= set(kept["near dedup"])
    assert secret not in kept["secret scan"][5] and "[secret]" in kept["secret scan"][5]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["secret scan"])
    tokenizer = Tokenizer.from_file(tokenizers_dir + "/byte_bpe_50k.json")
    for doc_id, text in kept["secret scan"].items():
        pieces = sorted((r.piece, bytes(r.ids)) for r in packed if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_near_copies_of_eighty_percent_go(spark, docs_of, tmp_path):
    words = [f"w{i}" for i in range(104)]
    # 100 shingles each, of which 90 are shared: a similarity of 90 / 110.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "x", *words[21:60], "y", *words[61:]]))]
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs_of(rows), str(tmp_path)).collect()] == [1]


def test_copies_without_or_with_repeated_ids_go(spark, docs_of, tmp_path):
    text = " ".join(f"w{i}" for i in range(104))
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "something else in only a few words"), (None, None), (8, "")]
    docs_of(rows).repartition(3).write.parquet(str(tmp_path / "stored"))
    left = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "stored")), str(tmp_path)).collect()
    assert sorted(map(repr, (r.text for r in left))) == sorted(map(repr, [text, rows[4][1], None, ""]))
