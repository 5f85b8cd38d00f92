"""JSON exports parse back to the stored rows; published messages decode back to the messages."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from spikewatch.operators import ingest as I
from spikewatch.sources import store, topics
from spikewatch.sources import tables as tb
from tests.compare import norm


def _num(x):
    return {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}.get(x, x) if isinstance(x, str) else x


def test_store_and_api_documents(spark, tables_root):
    results = tb.read_stored_results(spark, f"{tables_root}/odd")
    by_id = {r.id: r for r in results.collect()}
    for style in ("store", "api"):
        for row in store.export_documents(results, style).collect():
            doc = json.loads(row.json)
            stored = by_id[row.id]
            assert list(doc) == ["publisher", "time", "readings", "outliers", "stats"]
            assert doc["publisher"] == stored.publisher
            if stored.time is None:
                assert doc["time"] is None
            else:
                text = stored.time.replace(microsecond=stored.time.microsecond // 1000 * 1000).isoformat(
                    sep=" ", timespec="milliseconds")
                assert doc["time"] == ({"$date": text.replace(" ", "T") + "Z"} if style == "store" else text)
            if stored.stats is None:
                assert doc["stats"] is None
            else:
                assert norm(tuple(_num(doc["stats"][k]) for k in ("median", "mean", "sd"))) == norm(tuple(stored.stats))


def test_published_messages_decode_back(spark, tables_root):
    msgs = tb.read_messages(spark, f"{tables_root}/odd")
    records = topics.publish_messages(msgs).withColumn("value", F.col("value").cast("binary"))
    raw = records.selectExpr("key", "value", "topic", "0 AS partition", "message_id AS offset",
                             "current_timestamp() AS timestamp")
    decoded = {r.offset: r for r in I.decode_messages(raw).collect()}
    for m in msgs.collect():
        d = decoded[m.message_id]
        assert d.reason is None
        assert (d.publisher, d.readings) == (m.publisher, m.readings)
        rounded = (m.time + dt.timedelta(microseconds=500)).replace(
            microsecond=(m.time + dt.timedelta(microseconds=500)).microsecond // 1000 * 1000)
        assert d.time == rounded
