"""Topic records: reading subscriptions, and publishing messages as records.

A subscription reads the broker's fixed record schema (``RAW``). With a Kafka
cluster the source is Spark's ``kafka`` format; landed records (Parquet files
with the same schema) are read by the same functions, as a table or as a
stream, so every downstream transform is shared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.times import millis_utc_text, rounded_millis
from spikewatch.operators.ingest import DEFAULT_TOPICS, select_topics, topic_list
from spikewatch.schemas import RAW


def read_topics(spark: SparkSession, path: str, topics: str | Iterable[str] = DEFAULT_TOPICS,
                streaming: bool = False, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Landed records of the listed topics (exact names), as a table or a stream.

    A stream reads a folder and picks up each new file once; ``file_glob``
    restricts it to matching file names.
    """
    if streaming:
        reader = spark.readStream.schema(RAW)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        raw = reader.parquet(path)
    else:
        raw = spark.read.schema(RAW).parquet(path)
    return select_topics(raw.select(*[f.name for f in RAW.fields]), topics)


def read_kafka(spark: SparkSession, servers: str, topics: str | Iterable[str] = DEFAULT_TOPICS,
               streaming: bool = True, **options: str) -> DataFrame:
    """Subscribes to Kafka topics; needs the ``spark-sql-kafka`` package on the classpath."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribe", ",".join(topic_list(topics)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RAW.fields])


def message_json() -> F.Column:
    """The payload text of a message: ``{publisher, time, readings}``.

    Time is UTC text ``yyyy-MM-dd HH:mm:ss.SSS`` rounded to the nearest
    millisecond, so it reads back exactly; a null publisher is written as null.
    """
    doc = F.struct(
        F.col("publisher").alias("publisher"),
        millis_utc_text(rounded_millis(F.col("time"))).alias("time"),
        F.col("readings").alias("readings"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def publish_messages(messages: DataFrame, topic: str = "plant.readings") -> DataFrame:
    """Messages as keyless JSON records of ``topic``: ``message_id, key, value, topic``."""
    return messages.select(
        "message_id",
        F.lit(None).cast("binary").alias("key"),
        message_json().alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_records(records: DataFrame, path: str, partitions: int = 1) -> None:
    """Lands published records as a record-schema table (what a broker would hand back).

    Each message keeps its id as the offset; records are spread over
    ``partitions`` topic partitions by a hash of that id.
    """
    landed = records.select(
        "key",
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.pmod(F.xxhash64("message_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("message_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    landed.write.mode("errorifexists").parquet(path)


def write_kafka(records: DataFrame, servers: str, **options: str) -> None:
    """Writes ``key, value, topic`` records to Kafka; needs the ``spark-sql-kafka`` package."""
    writer = records.select("key", "value", "topic").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
