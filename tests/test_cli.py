"""The command line runs a named job and writes its result."""

import tempfile

from spikewatch.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "enrich_messages" in names and "answer_api_requests" in names
    assert "hottest_publisher" not in names


def test_run_writes_the_result(spark, tables_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["readings_median", f"{tables_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tables_root}/sf0.001/messages.parquet").count()
