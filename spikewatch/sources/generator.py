"""A distributed source of synthetic messages for load tests.

Messages have a fixed load shape: publishers ``publisher-0`` to
``publisher-5``, 9 to 14 integer readings of 2 to 7, each raised by 100 with
odds 1/4. Every value is a hash of ``(seed, message_id, position)``, so the
same ``n`` and ``seed`` give the same rows at any partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHERS = 6
MIN_READINGS = 9
MAX_READINGS = 14
START_MILLIS = 1750000000000


def _draw(seed: int, salt: str, *cols: Column, k: int) -> Column:
    """A uniform integer in ``[0, k)`` from a hash of the seed, a salt and the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), F.lit(k))


def generate_messages(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` messages ``message_id, publisher, time, readings``, one millisecond apart."""
    ids = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "message_id")
    mid = F.col("message_id")
    count = _draw(seed, "count", mid, k=MAX_READINGS - MIN_READINGS + 1) + MIN_READINGS

    def reading(i: Column) -> Column:
        base = _draw(seed, "value", mid, i, k=6) + 2
        spike = F.when(_draw(seed, "spike", mid, i, k=4) == 0, F.lit(100)).otherwise(F.lit(0))
        return (base + spike).cast("double")

    return ids.select(
        "message_id",
        F.concat(F.lit("publisher-"), _draw(seed, "publisher", mid, k=PUBLISHERS).cast("string")).alias("publisher"),
        F.timestamp_millis(F.lit(START_MILLIS) + mid).alias("time"),
        F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), reading).alias("readings"),
    )
