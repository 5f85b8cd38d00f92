"""Intermediate tables in the shared work folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spikewatch.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder that driver and executors share, and read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
