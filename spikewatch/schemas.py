"""Fixed schemas shared by every writer and reader of the engine's tables.

The result collection keeps the field order of the stored documents:
``id, publisher, time, readings, outliers, stats``. Every field but ``id`` is
nullable, because a stored document may carry only some of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.ArrayType(T.DoubleType(), containsNull=False)

OUTLIER = T.StructType(
    [
        T.StructField("detectionMethod", T.StringType()),
        T.StructField("readings", T.ArrayType(T.DoubleType())),
    ]
)

STATS = T.StructType(
    [
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
    ]
)

# Records as a message broker hands them over (the Kafka source schema).
RAW = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

# One decoded message.
MESSAGE = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("readings", T.ArrayType(T.DoubleType())),
    ]
)

# The result collection.
RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("readings", T.ArrayType(T.DoubleType())),
        T.StructField("outliers", T.ArrayType(OUTLIER)),
        T.StructField("stats", STATS),
    ]
)

RESULT_COLUMNS = [f.name for f in RESULT.fields]
RESULT_FIELDS = RESULT_COLUMNS[1:]

# Records that could not become a message, kept as a quarantine table.
REJECT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

REJECT_COLUMNS = [f.name for f in REJECT.fields]

# Reject reasons, in the order in which they are tested.
REASONS = ["blank", "malformed", "unknown_field", "bad_readings", "bad_time"]

# The name the service's own detector writes as ``detectionMethod``.
MAD_METHOD = "local_MedAbsDev"
MAD_THRESHOLD = 2.0
