"""Exported documents load into a new collection in any format, once."""

import tempfile

import pytest

from spikewatch.sources import store
from spikewatch.sources import tables as tb
from tests.compare import norm


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_round_trip(spark, tables_root, file_format):
    work = tempfile.mkdtemp(prefix="migrate-")
    stored = tb.read_stored_results(spark, f"{tables_root}/odd")
    store.write_documents(stored, work + "/export")
    odd = ["", "no document", "[]", '{"publisher":"p"}', '{"_id":{"$oid":"x1"},"readings":"many"}', '{"_id":{"$oid":"x2"},"time":{"$date":"then"}}']
    lines = spark.read.text(work + "/export").union(spark.createDataFrame([(x,) for x in odd], "value string"))
    for _ in range(2):
        store.migrate_documents(lines, work + "/new", work + "/rejects", file_format)
    cut = stored.selectExpr("id", "publisher", "timestamp_millis(unix_millis(time)) as time", "readings", "outliers", "stats")
    assert rows(store.scan_results(spark, work + "/new", file_format)) == rows(cut)
    assert sorted(r["value"] for r in spark.read.text(work + "/rejects").collect()) == sorted(odd)


def test_written_documents_read_back(spark, tables_root):
    work = tempfile.mkdtemp(prefix="export-")
    stored = tb.read_stored_results(spark, f"{tables_root}/sf0.001")
    for style in store.STYLES:
        store.write_documents(stored, f"{work}/{style}", style)
        assert rows(store.read_documents(spark, f"{work}/{style}")) == rows(store.export_documents(stored, style))
