"""The result collection on storage: scans, snapshots, appends and JSON exports.

The collection is a Parquet folder with the fixed ``RESULT`` schema. Changing
it never rewrites a folder in place: a batch change writes a new snapshot
folder and leaves the old one readable; ingest only appends.

Files are sorted by ``(publisher, time)`` within each write task, so the
row-group statistics let a publisher filter skip most of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.times import utc_text
from spikewatch.operators.enrich import DEFAULT_DETECTORS, enrich_messages
from spikewatch.schemas import RESULT, RESULT_COLUMNS
from spikewatch.session import path_exists

STYLES = ("store", "api")

#: Text formats keep microseconds and null fields; others ignore these options.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def scan_results(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Every stored row, read with the collection's fixed schema (no inference)."""
    return spark.read.schema(RESULT).format(file_format).options(**_OPTIONS).load(path).select(*RESULT_COLUMNS)


def _clustered(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_COLUMNS).sortWithinPartitions("publisher", "time")


def write_snapshot(results: DataFrame, path: str) -> None:
    """Writes the collection as a new snapshot folder; fails if the folder exists."""
    _clustered(results).write.mode("errorifexists").parquet(path)


def append_results(results: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Appends rows to the collection, creating it when absent; existing files are untouched.

    ``file_format`` is any that Spark writes and that can hold nested columns.
    """
    _clustered(results).write.format(file_format).options(**_OPTIONS).mode("append").save(path)


def message_doc_id(message_id: Column) -> Column:
    """24 lower-case hex digits derived from a message id; identical messages keep separate ids."""
    return F.substring(F.sha2(F.concat(F.lit("message:"), message_id.cast("string")), 256), 1, 24)


def write_results(messages: DataFrame, path: str, detectors=DEFAULT_DETECTORS, file_format: str = "parquet") -> None:
    """Enriches messages and appends them to the collection at ``path``, creating it when absent."""
    rows = enrich_messages(messages.withColumn("id", message_doc_id(F.col("message_id"))), detectors)
    append_results(rows, path, file_format)


def truncate_snapshot(results: DataFrame, path: str) -> None:
    """Writes an empty snapshot that keeps the collection's column names, types and order."""
    results.sparkSession.createDataFrame([], RESULT).write.mode("errorifexists").parquet(path)


def _time_member(time: Column, style: str) -> Column:
    if style == "store":
        return F.when(time.isNotNull(), F.struct(utc_text(time, iso=True).alias("$date")))
    return utc_text(time)


def document_json(style: str = "store", with_id: bool = False) -> Column:
    """The JSON document of a result row: ``publisher, time, readings, outliers, stats``.

    ``store`` writes time as ``{"$date": "yyyy-MM-ddTHH:mm:ss.SSSZ"}``; ``api``
    writes ``yyyy-MM-dd HH:mm:ss.SSS``; both in UTC with milliseconds truncated.
    Null fields are written as null; NaN and infinities as strings. ``with_id`` puts the
    member ``"_id": {"$oid": id}`` first.
    """
    if style not in STYLES:
        raise ValueError(f"unknown export style {style!r}; expected one of {STYLES}")
    fields = [
        F.col("publisher").alias("publisher"),
        _time_member(F.col("time"), style).alias("time"),
        F.col("readings").alias("readings"),
        F.col("outliers").alias("outliers"),
        F.col("stats").alias("stats"),
    ]
    if with_id:
        fields.insert(0, F.struct(F.col("id").alias("$oid")).alias("_id"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def export_documents(results: DataFrame, style: str = "store") -> DataFrame:
    """``id`` and the row's JSON document text."""
    return results.select("id", document_json(style).alias("json"))


def write_documents(results: DataFrame, path: str, style: str = "store") -> None:
    """Writes the collection as one text file set of JSON lines, each with its ``_id``."""
    results.select(document_json(style, with_id=True).alias("value")).write.mode("errorifexists").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written documents as ``id`` and ``json``, the document without its ``_id``."""
    line = F.col("value")
    found = F.from_json(line, "_id struct<`$oid`: string>")["_id"]["$oid"]
    return spark.read.text(path).select(found.alias("id"), F.regexp_replace(line, _ID_MEMBER, "{").alias("json"))


_ID_MEMBER = r'''^\{"_id":\{"\$oid":(?:null|"(?:[^"\\]|\\.)*")\},'''

#: A store's document, read strictly: a line that doesn't fit keeps its text in ``broken``.
_DOCUMENT = """_id struct<`$oid`: string>, publisher string, time struct<`$date`: string>, readings array<double>,
    outliers array<struct<detectionMethod: string, readings: array<double>>>,
    stats struct<median: double, mean: double, sd: double>, broken string"""


def parse_documents(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(results, rejects)`` of a store's exported JSON lines (column ``value``).

    A line is rejected, with its text, if it isn't a document with an ``_id`` or a member
    has the wrong type. Of equal ids, one document counts.
    """
    doc = lines.select("value", F.from_json("value", _DOCUMENT, {"columnNameOfCorruptRecord": "broken"}).alias("d"))
    at = F.col("d.time")["$date"]
    time = F.when(at.rlike(r"^-?\d{4,6}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"), at.try_cast("timestamp"))
    named = doc.select(
        "value", F.col("d._id")["$oid"].alias("id"), F.col("d.publisher").alias("publisher"), time.alias("time"),
        F.col("d.readings").alias("readings"), F.col("d.outliers").alias("outliers"), F.col("d.stats").alias("stats"),
        (F.col("d.broken").isNotNull() | (at.isNotNull() & time.isNull())).alias("broken"),
    )
    good = F.col("id").isNotNull() & ~F.col("broken")
    return named.where(good).select(*RESULT_COLUMNS).dropDuplicates(["id"]), named.where(~good).select("value")


def migrate_documents(lines: DataFrame, path: str, rejects: str, file_format: str = "parquet") -> None:
    """Adds a store's exported documents to the collection at ``path``, which is created if absent.

    Documents whose id is stored already are left out, so loading an export again adds
    nothing. Lines that are no document go to the text folder ``rejects``.
    """
    spark = lines.sparkSession
    results, broken = parse_documents(lines)
    if path_exists(spark, path):
        results = results.join(scan_results(spark, path, file_format).select("id"), "id", "left_anti")
    append_results(results, path, file_format)
    known = spark.read.text(rejects) if path_exists(spark, rejects) else broken.limit(0)
    broken.distinct().join(known, "value", "left_anti").write.mode("append").text(rejects)
