"""Ready-made jobs over a folder with the tables ``documents``, ``embeddings`` and ``benchmark``; each takes ``(spark, data_dir)``.

Tokenizer files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import (
    bpe_tree,
    clustering,
    context_mixing,
    exact_dedup,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    secrets,
)
from spikewatch.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, with the CRC-32 of its ids there."""
    packed = packing.pack_documents(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality.measure_documents(_documents(spark, data_dir))


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of its exact copies (blanks aside)."""
    return exact_dedup.mark_copies(_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secrets.secret_report(_documents(spark, data_dir))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near duplicates and whether it stands for the group."""
    return near_dedup.near_duplicates(_documents(spark, data_dir), percent=85)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language model's score of every document, learned from six sevenths of them."""
    return context_mixing.score_documents(_documents(spark, data_dir), "crc32(cast(doc_id as string)) % 7 = 2")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = language_id.identify(docs, language_id.learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many characters went."""
    docs = _documents(spark, data_dir).select("doc_id", "text", F.length("text").alias("before"))
    return line_dedup.drop_repeated_passages(docs).select(
        "doc_id", "text", (F.col("before") - F.length("text")).cast("long").alias("removed_chars")
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe_tree.encode_documents(_documents(spark, data_dir), ranks)
    return bpe_tree.decode_documents(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of eight, which start at embeddings drawn by a seeded digest of their ids."""
    return clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"), "sha2(concat('3:', vec_id), 256)")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes of every document."""
    return mixing.mix_documents(_documents(spark, data_dir))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
