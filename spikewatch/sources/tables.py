"""Reading the service's tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.schemas import RAW, RESULT_COLUMNS


def spread(df: DataFrame) -> DataFrame:
    """Spreads rows over every core when the input arrives in fewer splits than cores.

    Per-row work (statistics over arrays) is narrow, so its parallelism is the
    number of input splits. Large tables come in many files and pass through
    unchanged; a table stored as one small file gets one round-robin shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A table's path for streams, which take a single file only by a pattern; it finds a folder of files as well."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages: ``message_id, publisher, time, readings``."""
    return read_table(spark, data_dir, "messages").select(
        "message_id", "publisher", "time", F.col("readings").cast("array<double>").alias("readings")
    )


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed topic records with the broker's record schema."""
    return read_table(spark, data_dir, "raw_records").select(*[F.col(f.name).cast(f.dataType) for f in RAW.fields])


def read_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored result collection, columns in the collection's order."""
    return read_table(spark, data_dir, "stored_results").select(*RESULT_COLUMNS)
