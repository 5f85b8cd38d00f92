"""Named jobs over a folder of the service's tables.

Each job takes a Spark session and the folder that holds the tables
(``raw_records``, ``messages``, ``stored_results``, ``result_changes``,
``api_requests``, ``detector_config``) and returns a DataFrame. Jobs that write
tables or run streams put them in a fresh folder under the session's shared
work folder (see :mod:`spikewatch.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import api as API
from spikewatch.operators import changes as C
from spikewatch.operators import enrich as E
from spikewatch.operators import ingest as I
from spikewatch.operators import listing as L
from spikewatch.operators import lookup as LK
from spikewatch.operators import reports as R
from spikewatch.schemas import RECORD_KEY
from spikewatch.session import new_run_dir
from spikewatch.sources import store, topics
from spikewatch.sources import tables as tb
from spikewatch.streaming import ingest as ST
from spikewatch.streaming import upkeep as U

_ENRICHED = ["message_id", "publisher", "time", "readings", "outliers", "stats"]

#: Stands for the publisher with the most stored rows, where no name is given (null is a publisher too).
BUSIEST = object()


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages spread over every core for per-row work."""
    return tb.spread(tb.read_messages(spark, data_dir))


# --- per-message statistics and detectors -------------------------------------------------


def readings_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's arithmetic mean."""
    return E.readings_mean(_messages(spark, data_dir)).select("message_id", "mean")


def readings_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's exact median."""
    return E.readings_median(_messages(spark, data_dir)).select("message_id", "median")


def readings_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's sample standard deviation."""
    return E.readings_stddev(_messages(spark, data_dir)).select("message_id", "sd")


def readings_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's statistics record."""
    return E.readings_stats(_messages(spark, data_dir)).select("message_id", "stats")


def readings_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's median absolute deviation."""
    return E.readings_mad(_messages(spark, data_dir)).select("message_id", "mad")


def mad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's MAD score."""
    return E.mad_scores(_messages(spark, data_dir)).select("message_id", "scores")


def mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MAD detector's entry for every message."""
    return E.mad_outliers(_messages(spark, data_dir)).select("message_id", "outlier")


def apply_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detector of the configured list over every message."""
    config = tb.read_table(spark, data_dir, "detector_config")
    return E.apply_detector_table(_messages(spark, data_dir), config).select("message_id", "outliers")


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which configured detectors flag the same readings of a message."""
    return E.detector_agreement(_messages(spark, data_dir), tb.read_table(spark, data_dir, "detector_config"))


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core enrichment of every message."""
    return E.enrich_messages(_messages(spark, data_dir)).select(*_ENRICHED)


def messages_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched messages with at least one flagged reading."""
    return E.messages_with_outliers(_messages(spark, data_dir)).select(*_ENRICHED)


def outlier_readings_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flagged reading."""
    out = E.outlier_readings_flat(_messages(spark, data_dir))
    return out.select("message_id", "publisher", "time", F.col("position").cast("int"), "reading", "score")


def recheck_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of stored statistics and outlier lists against recomputed ones."""
    return E.recheck_stored_results(tb.spread(tb.read_stored_results(spark, data_dir)))


def stored_results_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose own detector entry flags readings."""
    return E.stored_results_with_outliers(tb.read_stored_results(spark, data_dir))


# --- topic records: reading, ids, decoding ------------------------------------------------


def _subscribed(spark: SparkSession, data_dir: str, topics: str = I.DEFAULT_TOPICS) -> DataFrame:
    return I.select_topics(tb.read_raw_records(spark, data_dir), topics)


def _decoded(spark: SparkSession, data_dir: str, mode: str = "lenient") -> DataFrame:
    return I.decode_messages(I.distinct_records(_subscribed(spark, data_dir)), mode)


def read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the default subscription, copies kept."""
    return topics.read_topics(spark, tb.table_path(data_dir, "raw_records"), I.DEFAULT_TOPICS)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stable id per distinct record, all topics."""
    coords = tb.read_raw_records(spark, data_dir).select(*RECORD_KEY).distinct()
    return I.assign_ids(coords)


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record with its number of copies."""
    return I.dedupe_redelivered_records(tb.read_raw_records(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct subscribed record decoded, with a reject reason where it fails."""
    return _decoded(spark, data_dir, "lenient")


def decode_messages_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """As decode_messages, with decimal-fraction times and impossible dates rejected."""
    return _decoded(spark, data_dir, "fraction")


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decode into messages."""
    return I.valid_messages(_decoded(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: records that cannot become messages, with reasons."""
    return I.rejected_messages(_decoded(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and reject reason."""
    return I.reject_reason_counts(_decoded(spark, data_dir))


def normalize_times_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message time members read the service's lenient way."""
    return I.normalize_times(I.distinct_records(_subscribed(spark, data_dir)), "lenient")


def normalize_times_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message time members read as decimal fractions, impossible dates null."""
    return I.normalize_times(I.distinct_records(_subscribed(spark, data_dir)), "fraction")


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records whose only fault is their form, as results, with the reason they were rejected for."""
    decoded = I.decode_records(I.distinct_records(_subscribed(spark, data_dir)))
    return U.recovered_messages(decoded.where(F.col("reason").isNotNull()), "value").select(
        *RECORD_KEY, "reason", "publisher", "time", "readings", "outliers", "stats"
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages as keyless JSON records of plant.readings, landed with the record schema and read back."""
    records = topics.publish_messages(tb.read_messages(spark, data_dir), "plant.readings")
    path = new_run_dir(spark, "publish") + "/records"
    topics.write_records(records, path, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    landed = topics.read_topics(spark, path, "plant.readings")
    return landed.select(
        F.col("offset").alias("message_id"), "key", F.col("value").cast("string").alias("value"), "topic"
    )


# --- the result collection: scans, lookups, listings ---------------------------------------


def hottest_publisher(results: DataFrame) -> str | None:
    """The publisher with the most stored rows (ties: smallest); the example parameter of one-publisher jobs."""
    row = (
        results.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "publisher")
        .first()
    )
    return None if row is None else row["publisher"]


def _one_publisher(results: DataFrame, publisher: object) -> str | None:
    return hottest_publisher(results) if publisher is BUSIEST else publisher


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the fixed schema."""
    return store.scan_results(spark, tb.table_path(data_dir, "stored_results"))


def filter_by_publisher(spark: SparkSession, data_dir: str, publisher: object = BUSIEST) -> DataFrame:
    """All stored rows of one publisher."""
    results = scan_results(spark, data_dir)
    return L.filter_by_publisher(results, _one_publisher(results, publisher))


def find_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows named by the by-id requests."""
    requests = LK.by_id_requests(tb.read_table(spark, data_dir, "api_requests"))
    return LK.find_by_ids(scan_results(spark, data_dir), requests)


def result_ids_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested id is stored."""
    return LK.result_ids_exist(scan_results(spark, data_dir), tb.read_table(spark, data_dir, "api_requests"))


def result_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each by-id request with its stored row or not found."""
    return LK.result_by_id(scan_results(spark, data_dir), tb.read_table(spark, data_dir, "api_requests"))


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher list with positions."""
    return L.distinct_publishers(scan_results(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page metadata of the whole collection at 20 rows per page."""
    return L.page_counts(scan_results(spark, data_dir), size=20)


def page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 2 of 20 rows sorted by publisher, then newest first."""
    return L.page_results(scan_results(spark, data_dir), ["publisher,asc", "time,desc"], page=2, size=20)


def browse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of 50 rows by descending mean, with page metadata."""
    return L.browse_results(scan_results(spark, data_dir), ["stats.mean,desc"], page=3, size=50)


def publisher_search(spark: SparkSession, data_dir: str, publisher: object = BUSIEST) -> DataFrame:
    """First page of one publisher's rows, newest first, with totals."""
    results = scan_results(spark, data_dir)
    return L.publisher_search(results, _one_publisher(results, publisher), ["time,desc"], page=0, size=20)


def latest_for_publisher(spark: SparkSession, data_dir: str, publisher: object = BUSIEST, n: int = 1) -> DataFrame:
    """One publisher's ``n`` most recent stored results."""
    results = scan_results(spark, data_dir)
    return L.latest_for_publisher(results, _one_publisher(results, publisher), n)


def latest_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every publisher's most recent stored result."""
    return L.latest_per_publisher(scan_results(spark, data_dir))


def page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page and slot of every row when walking pages of 1000 by ascending time."""
    return L.page_walk(scan_results(spark, data_dir), ["time,asc"], size=1000)


def publisher_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and pages of 20 per publisher."""
    return L.publisher_result_counts(scan_results(spark, data_dir), size=20)


def answer_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the whole read-request log."""
    return API.answer_api_requests(scan_results(spark, data_dir), tb.read_table(spark, data_dir, "api_requests"))


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten stored rows, also printed to the job log."""
    rows = L.preview_results(scan_results(spark, data_dir), 10)
    rows.show(10, truncate=False)
    return rows


# --- changes: each writes a new snapshot and reads it back ---------------------------------


def _snapshot(spark: SparkSession, label: str, collection: DataFrame) -> DataFrame:
    path = new_run_dir(spark, label) + "/collection"
    store.write_snapshot(collection, path)
    return store.scan_results(spark, path)


def _changed(spark: SparkSession, data_dir: str, label: str, op) -> DataFrame:
    results = scan_results(spark, data_dir)
    changes = tb.read_table(spark, data_dir, "result_changes")
    return _snapshot(spark, label, op(results, changes))


def insert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after the log's POSTs."""
    return _changed(spark, data_dir, "insert", C.insert_results)


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after the log's PUTs."""
    return _changed(spark, data_dir, "upsert", C.upsert_results)


def patch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after the log's PATCHes."""
    return _changed(spark, data_dir, "patch", C.patch_results)


def delete_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after the log's DELETEs."""
    return _changed(spark, data_dir, "delete", C.delete_results)


def apply_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after the whole log."""
    return _changed(spark, data_dir, "merge", C.apply_result_changes)


def result_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every result, from the stored row through the whole log."""
    return C.result_versions(scan_results(spark, data_dir), tb.read_table(spark, data_dir, "result_changes"))


def repair_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection with statistics and outliers of the current detector, as a new snapshot."""
    return _snapshot(spark, "repair", E.repair_stored_results(tb.spread(scan_results(spark, data_dir))))


def truncate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after emptying the collection into a new snapshot."""
    results = scan_results(spark, data_dir)
    path = new_run_dir(spark, "truncate") + "/collection"
    store.truncate_snapshot(results, path)
    after = store.scan_results(spark, path).agg(F.count(F.lit(1))).scalar()
    return results.agg(F.count(F.lit(1)).alias("rows_before")).select("rows_before", after.alias("rows_after"))


# --- exports ----------------------------------------------------------------------------


def _export(spark: SparkSession, data_dir: str, style: str) -> DataFrame:
    path = new_run_dir(spark, f"export-{style}") + "/documents"
    store.write_documents(scan_results(spark, data_dir), path, style)
    return store.read_documents(spark, path)


def export_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-style JSON documents of every stored row."""
    return _export(spark, data_dir, "store")


def export_api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """API-style JSON documents of every stored row."""
    return _export(spark, data_dir, "api")


# --- ingest: backfill and streams --------------------------------------------------------


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill over all landed records; returns the written result table."""
    target = new_run_dir(spark, "ingest-batch")
    ST.ingest_batch(_subscribed(spark, data_dir), target)
    return ST.read_ingested(spark, target)


def _raw_stream(spark: SparkSession, data_dir: str, topic_names: str = I.DEFAULT_TOPICS) -> DataFrame:
    return topics.read_topics(spark, tb.stream_path(data_dir, "raw_records"), topic_names, streaming=True)


def _run_ingest_stream(spark: SparkSession, data_dir: str, topic_names: str) -> str:
    target = new_run_dir(spark, "ingest-stream")
    query = ST.start_ingest(_raw_stream(spark, data_dir, topic_names), target, target + "/_checkpoint",
                            trigger=None, preview_rows=ST.PREVIEW_ROWS)
    ST.run_to_end(query)
    return target


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stream over all landed records, run to the end; returns the result table."""
    return ST.read_ingested(spark, _run_ingest_stream(spark, data_dir, I.DEFAULT_TOPICS))


def stream_multi_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stream subscribed to plant.readings and lab.readings only."""
    return ST.read_ingested(spark, _run_ingest_stream(spark, data_dir, "plant.readings,lab.readings"))


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine stream run to the end; returns the quarantine folder."""
    target = new_run_dir(spark, "quarantine")
    query = ST.start_quarantine(_raw_stream(spark, data_dir), target + "/rejects", target + "/_checkpoint",
                                trigger=None)
    ST.run_to_end(query)
    return spark.read.parquet(target + "/rejects").select("topic", "partition", "offset", "payload", "reason")


def stream_enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages enriched by a stream (several micro-batches) and read back."""
    target = new_run_dir(spark, "enrich-stream")
    schema = tb.read_table(spark, data_dir, "messages").schema
    source = spark.readStream.schema(schema).parquet(tb.stream_path(data_dir, "messages"))
    source = source.select("message_id", "publisher", "time", F.col("readings").cast("array<double>").alias("readings"))
    query = ST.start_enrich(source, target + "/results", target + "/_checkpoint", trigger=None)
    ST.run_to_end(query)
    return spark.read.parquet(target + "/results").select(*_ENRICHED)


def stream_preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prints the first ten results of each micro-batch of the ingest stream; returns the same rows."""
    target = new_run_dir(spark, "preview-stream")
    query = ST.start_preview(_raw_stream(spark, data_dir), target + "/_checkpoint", trigger=None)
    ST.run_to_end(query)
    decoded = I.decode_messages(_subscribed(spark, data_dir))
    return L.preview_results(ST.enriched_results(decoded), ST.PREVIEW_ROWS)


# --- reports ----------------------------------------------------------------------------


def publisher_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and day: messages, readings, flagged readings and their share."""
    return R.publisher_outlier_rates(scan_results(spark, data_dir))


def outlier_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a publisher's share of flagged readings is high."""
    return R.outlier_bursts(_messages(spark, data_dir))


def publisher_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and day: messages, readings and the median of message medians."""
    return R.publisher_daily_stats(_messages(spark, data_dir))


def message_level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose whole level is off among their publisher's messages of the day."""
    return R.message_level_outliers(_messages(spark, data_dir))


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's own detector threshold, which flags at most one reading in twenty."""
    return R.calibrate_thresholds(_messages(spark, data_dir))


def publisher_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher names of messages and stored results that are spellings of one name."""
    return R.publisher_spellings(tb.read_messages(spark, data_dir), scan_results(spark, data_dir))


def publisher_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of more than a day in which a publisher sent nothing."""
    return R.publisher_outages(tb.read_messages(spark, data_dir))


def message_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per topic and lag of message time behind broker time."""
    decoded = I.decode_records(I.distinct_records(_subscribed(spark, data_dir)))
    return R.message_lag_report(decoded.where(F.col("reason").isNull()))


def payload_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct payloads and retried records per subscribed topic."""
    return R.payload_retry_counts(I.distinct_records(_subscribed(spark, data_dir)))
