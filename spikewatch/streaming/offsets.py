"""The records a stream has seen, remembered as ranges of offsets.

A topic partition numbers its records, so those seen are a few ranges, and the memory
grows with the gaps between them rather than with the records. Ranges end at multiples of
``SEGMENT`` offsets at the latest: a partition that holds a third of all records is walked
by many tasks, and a whole segment costs one row.

Every micro-batch reads the version that the batch before it wrote and writes its own. A
batch that is repeated after a failure thus finds the same records new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 20
SEGMENT = 1 << SEGMENT_BITS

RANGES = "topic string, partition int, segment long, first long, last long"
_SEGMENT = ["topic", "partition", "segment"]


def _spans(records: DataFrame, *more: Column) -> DataFrame:
    """Records as ranges of one offset each."""
    offset = F.col("offset")
    return records.select(
        "topic", "partition", F.shiftright(offset, SEGMENT_BITS).alias("segment"), offset.alias("first"), offset.alias("last"), *more
    )


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each record that no range of ``seen`` holds."""
    kept = F.struct(*records.columns).alias("record")
    both = _spans(records, kept).unionByName(seen, allowMissingColumns=True)
    # A known range comes before a record that starts it.
    before = Window.partitionBy(*_SEGMENT).orderBy("first", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    reached = both.withColumn("reached", F.max("last").over(before))
    new = F.col("record").isNotNull() & F.coalesce(F.col("reached") < F.col("first"), F.lit(True))
    return reached.where(new).select("record.*")


def with_records(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of ``seen`` and the offsets of ``records``, merged where they touch."""
    both = _spans(records).unionByName(seen)
    by_offset = Window.partitionBy(*_SEGMENT).orderBy("first")
    reached = F.max("last").over(by_offset.rowsBetween(Window.unboundedPreceding, -1))
    apart = both.withColumn("apart", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    numbered = apart.withColumn("range", F.sum("apart").over(by_offset.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_SEGMENT, "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")


def version_folder(checkpoint: str, batch: int) -> str:
    return f"{checkpoint.rstrip('/')}/seen-offsets/batch={batch}"


def read_version(spark: SparkSession, checkpoint: str, batch: int) -> DataFrame:
    """The ranges after micro-batch ``batch``; none before the first one."""
    if batch < 0:
        return spark.createDataFrame([], RANGES)
    return spark.read.schema(RANGES).parquet(version_folder(checkpoint, batch))
