"""Ranges of seen offsets, merging batches under a running stream, and recovering rejects."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F
from spikewatch.schemas import RAW
from spikewatch.sources import topics
from spikewatch.streaming import offsets
from tests.compare import norm

T0 = dt.datetime(2025, 6, 20, 12, 0, 0)


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def records(spark, offsets_in, payload='{"publisher":"p","readings":[1,2,9]}'):
    return spark.createDataFrame([(None, payload.encode(), "plant.readings", o % 2, o, T0) for o in offsets_in], RAW)


def test_ranges_remember_every_offset_and_merge(spark, monkeypatch):
    monkeypatch.setattr(offsets, "SEGMENT_BITS", 4)
    rng = random.Random(5)
    seen, known = offsets.read_version(spark, "", -1), set()
    for _ in range(4):
        batch = [rng.randrange(200) for _ in range(120)]
        df = records(spark, batch + batch[:20]).repartition(3)
        new = [r.offset for r in offsets.unseen_records(df, seen).collect()]
        assert sorted(new) == sorted(set(batch) - known)
        known |= set(batch)
        seen = spark.createDataFrame(offsets.with_records(seen, df).collect(), offsets.RANGES)
    got = [(r.partition, o) for r in seen.collect() for o in range(r.first, r.last + 1) if o % 2 == r.partition]
    assert sorted(got) == sorted((o % 2, o) for o in known)
    dense = records(spark, range(800)).withColumn("partition", F.lit(0))
    assert offsets.with_records(offsets.read_version(spark, "", -1), dense).count() == 800 / 16
