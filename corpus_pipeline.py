"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import line_dedup, near_dedup, packing, quality, secrets
from spikewatch.llm.jobs import tokenizer_file
from spikewatch.llm.tables import written
from spikewatch.sources.tables import read_table

#: Documents that share so much of their five-word shingles are near duplicates.
NEAR_PERCENT = 80


def _measured_again(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` following the changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents of which nothing is left."""
    return _measured_again(line_dedup.drop_repeated_passages(docs).where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates.

    Rows are told apart by their place in the stored table ``docs``, so copies whose
    ``doc_id`` is null or repeated go as well. Documents without words stay.
    """
    row = "row__number"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_dedup.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), percent=NEAR_PERCENT)
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return numbered.join(gone, row, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in texts by a mark."""
    spans = "secret_spans"
    found = secrets.find_secrets(docs, spans)
    return _measured_again(found.withColumn("text", secrets.redact(F.col("text"), F.col(spans))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, each piece with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_passages),
    ("near dedup", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
