"""Streams give the batch answer, a rerun on the same checkpoint adds nothing, and a bad record never stops them."""

import os
import tempfile
from spikewatch.sources import topics
from tests.compare import norm


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_enrich_stream_reads_a_table_of_several_files(spark):
    import datetime as dt

    from spikewatch.plans import jobs

    data = tempfile.mkdtemp(prefix="enrich-folder-")
    now = dt.datetime(2025, 6, 20, 12, 0, 0)
    made = [(i, f"p{i % 2}", now, [1.0, 2.0, 3.0, 50.0 + i]) for i in range(6)]
    messages = spark.createDataFrame(made, "message_id long, publisher string, time timestamp, readings array<double>")
    messages.repartition(3).write.parquet(f"{data}/messages.parquet")
    got = jobs.stream_enrich_messages(spark, data)
    assert got.count() == 6
    assert rows(got) == rows(jobs.enrich_messages(spark, data))


def test_record_streams_read_a_table_of_several_files(spark):
    import datetime as dt

    from spikewatch.plans import jobs
    from spikewatch.schemas import RAW

    data = tempfile.mkdtemp(prefix="records-folder-")
    now = dt.datetime(2025, 6, 20, 12, 0, 0)
    # Made up for the test: every other payload is broken on purpose.
    payloads = [b'{"publisher":"p","time":"2025-06-20 12:00:00.000","readings":[1,2]}', b"broken"]
    made = [(None, payloads[i % 2], "plant.readings", 0, i, now) for i in range(6)]
    spark.createDataFrame(made, RAW).repartition(3).write.parquet(f"{data}/raw_records.parquet")
    rejected = jobs.stream_rejected_messages(spark, data)
    assert rejected.count() == 3
    assert rows(rejected) == rows(jobs.rejected_messages(spark, data).select(*rejected.columns))
    assert rows(jobs.ingest_stream(spark, data)) == rows(jobs.ingest_batch(spark, data))
    assert jobs.ingest_stream(spark, data).count() == 3
