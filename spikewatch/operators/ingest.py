"""Ingest operators over broker records: ids, deduplication, decoding and quarantine.

A record is named by ``(topic, partition, offset)``; a record landed twice is
the same record, landed as an identical row. Everything here is narrow except
deduplication and the reports, which are hash aggregations with a map-side
partial step; deduplication hashes the whole record, an evenly spread key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import payloads
from spikewatch.schemas import RAW, REJECT_COLUMNS

DEFAULT_TOPICS = "plant.readings,plant.readings.backfill,lab.readings"

DECODED_COLUMNS = ["topic", "partition", "offset", "publisher", "time", "readings", "reason", "payload"]


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """A comma-separated subscription list as exact topic names (case and spaces kept)."""
    if isinstance(topics, str):
        return [t for t in topics.split(",") if t != ""]
    return list(topics)


def select_topics(raw: DataFrame, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records whose topic is exactly one of ``topics``; pushed to the scan as an ``IN`` filter."""
    return raw.where(F.col("topic").isin(*topic_list(topics)))


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """24 lower-case hex digits that depend only on the record's coordinates.

    The same record gets the same id on every read and replay; identical
    payloads at different offsets get different ids.
    """
    coords = F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))
    return F.substring(F.sha2(coords, 256), 1, 24)


def assign_ids(raw: DataFrame) -> DataFrame:
    """Adds ``id`` to every record (see :func:`record_id`)."""
    return raw.withColumn("id", record_id(F.col("topic"), F.col("partition"), F.col("offset")))


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies of a record are identical rows, so a plain ``distinct`` gives one row
    per record; it runs as a hash aggregation with a map-side partial step,
    where keeping one of several differing rows would need a sort-based one.
    """
    return raw.distinct()


def dedupe_redelivered_records(raw: DataFrame) -> DataFrame:
    """One row per record with ``copies``, the number of times it was landed.

    Copies are identical rows, so grouping on every column is grouping on the
    record; a hash aggregation whose partial step runs before the shuffle.
    """
    columns = [f.name for f in RAW.fields]
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).select(*columns, "copies")


def decode_messages(raw: DataFrame, mode: str = "lenient") -> DataFrame:
    """Decodes every record's payload; rows that cannot be used carry a ``reason``."""
    return payloads.decode_payloads(raw, "value", "timestamp", mode).select(*DECODED_COLUMNS)


def decode_records(raw: DataFrame, mode: str = "lenient") -> DataFrame:
    """The records with their decoded columns added, every record column kept (key, timestamp, ...)."""
    return payloads.decode_payloads(raw, "value", "timestamp", mode)


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Decoded records that became messages."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "payload")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Decoded records that could not become messages, as a quarantine table with ids."""
    rej = decoded.where(F.col("reason").isNotNull())
    return assign_ids(rej).select(*REJECT_COLUMNS)


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    """Records per ``(topic, reason)``; decodable records are counted under ``ok``."""
    return decoded.groupBy("topic", F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("records")
    )


def normalize_times(raw: DataFrame, mode: str = "lenient") -> DataFrame:
    """``time_text`` and its instant for every JSON-object payload with a string or integer time."""
    out = payloads.time_members(raw, "value", mode)
    return out.select("topic", "partition", "offset", "time_text", "time")
