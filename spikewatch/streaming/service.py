"""The ingest service: one stream that runs until it is stopped, with upkeep of its table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spikewatch.operators.ingest import DEFAULT_TOPICS
from spikewatch.sources import topics as T
from spikewatch.streaming import ingest, upkeep

KAFKA = "kafka:"


def start(spark: SparkSession, source: str, target: str, topics: str = DEFAULT_TOPICS, trigger: str = ingest.DEFAULT_TRIGGER,
          file_format: str = ingest.PARQUET, checkpoint: str | None = None) -> StreamingQuery:
    """Starts the stream from ``source``: a folder of landed records, or ``kafka:`` and the brokers' addresses."""
    if source.startswith(KAFKA):
        raw = T.read_kafka(spark, source.removeprefix(KAFKA), topics)
    else:
        raw = T.read_topics(spark, source, topics, streaming=True)
    return ingest.start_ingest(raw, target, checkpoint or f"{target.rstrip('/')}/_checkpoint", trigger=trigger, file_format=file_format)


def run(spark: SparkSession, source: str, target: str, topics: str = DEFAULT_TOPICS, trigger: str = ingest.DEFAULT_TRIGGER,
        file_format: str = ingest.PARQUET, checkpoint: str | None = None, merge_every: float = 3600) -> None:
    """Runs the stream until it is stopped or fails, and merges its small batches every so many seconds (0: never)."""
    query = start(spark, source, target, topics, trigger, file_format, checkpoint)
    while not query.awaitTermination(merge_every or None):
        upkeep.compact_batches(spark, target, file_format)
