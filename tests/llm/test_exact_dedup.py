import hashlib
import random
import re
from collections import defaultdict

from spikewatch.llm import exact_dedup as D


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", text or "").encode()).digest()


def test_bucket_inserts_deletes_and_grows():
    rng = random.Random(5)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    bucket, live = D.DigestBucket(), set()
    for _ in range(12_000):
        key = rng.choice(keys)
        if rng.random() < 0.7:
            assert bucket.insert(key) == (key not in live)
            live.add(key)
        else:
            assert bucket.delete(key) == (key in live)
            live.discard(key)
    assert bucket.live == live
    assert all(bucket.holds(k) == (k in live) for k in keys)
    assert len(bucket.cells) >= len(live) // 4
    again = D.DigestBucket(bucket.live, bucket.cells.tobytes())
    assert all(again.holds(k) == (k in live) for k in keys)


def test_groups_equal_brute_force(docs_of):
    rows = [(i, f"text {i % 40} " + " " * (i % 3)) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " \n\t"), (None, "text 1"), (7, "text 7 "), (950, "x y"), (951, "xy")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[digest(t)].append((-len(t or ""), i is None, i or 0, i))
    want = sorted(
        ((i, min(groups[digest(t)])[3], len(groups[digest(t)]), i == min(groups[digest(t)])[3], digest(t)) for i, t in rows),
        key=repr,
    )
    for size in (D.BUCKET_DIGESTS, 10):
        out = D.mark_copies(docs_of(rows).repartition(3), size).collect()
        assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in out), key=repr) == want
    assert D.mark_copies(docs_of([])).collect() == []


def test_index_keeps_live_digests(docs_of):
    first = D.digest_documents(docs_of([(i, f"doc {i}") for i in range(50)]))
    more = D.digest_documents(docs_of([(i, f"doc {i}") for i in range(40, 60)]))
    gone = D.digest_documents(docs_of([(i, f"doc {i}") for i in range(5)]))
    index = D.update_index(D.build_index(first, 4), more, gone, 4).collect()
    live = {bytes(r.digests)[i : i + 32] for r in index for i in range(0, len(r.digests), 32)}
    assert live == {digest(f"doc {i}") for i in range(5, 60)}
