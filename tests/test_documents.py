"""End to end: payload text to stored document, against documents whose values are fixed."""

import json

import pytest

from spikewatch.operators import enrich as E
from spikewatch.operators import ingest as I
from spikewatch.sources import store
from spikewatch.sources.generator import generate_messages
from tests.test_decode import records

# Payload, export style, and the expected document (parsed).
CASES = [
    (
        '{"publisher": "publisher-id", "time": "2015-11-03 15:03:30.352", "readings": [1,13,192,7,8,99,1014,4]}',
        "store",
        {"publisher": "publisher-id", "time": {"$date": "2015-11-03T15:03:30.352Z"},
         "readings": [1.0, 13.0, 192.0, 7.0, 8.0, 99.0, 1014.0, 4.0],
         "outliers": [{"detectionMethod": "local_MedAbsDev", "readings": [192.0, 99.0, 1014.0]}],
         "stats": {"median": 10.5, "mean": 167.25, "sd": 348.74868151312467}},
    ),
    (
        '{"publisher": "publisher-4", "readings": [2,107,4,7,3,3,7,7,105,4,6], "time": "2016-01-04 15:07:42.300925"}',
        "store",
        {"publisher": "publisher-4", "time": {"$date": "2016-01-04T15:12:42.925Z"},
         "readings": [2.0, 107.0, 4.0, 7.0, 3.0, 3.0, 7.0, 7.0, 105.0, 4.0, 6.0],
         "outliers": [{"detectionMethod": "local_MedAbsDev", "readings": [107.0, 105.0]}],
         "stats": {"median": 6.0, "mean": 23.18181818181818, "sd": 40.98735947049573}},
    ),
    (
        '{"publisher": "publisher-1", "readings": [103,6,104,7,102,7,2,5,3,3,2,6,5], "time": "2016-01-05 10:25:59.059"}',
        "api",
        {"publisher": "publisher-1", "time": "2016-01-05 10:25:59.059",
         "readings": [103.0, 6.0, 104.0, 7.0, 102.0, 7.0, 2.0, 5.0, 3.0, 3.0, 2.0, 6.0, 5.0],
         "outliers": [{"detectionMethod": "local_MedAbsDev", "readings": [103.0, 104.0, 102.0]}],
         "stats": {"median": 6.0, "mean": 27.30769230769231, "sd": 43.18638793143162}},
    ),
]


@pytest.mark.parametrize("payload,style,expected", CASES)
def test_payload_to_document(spark, payload, style, expected):
    decoded = I.decode_messages(records(spark, [payload]))
    results = E.enrich_messages(I.assign_ids(I.valid_messages(decoded)))
    doc = json.loads(store.export_documents(results, style).first().json)
    assert list(doc) == list(expected)
    assert doc == expected


def test_empty_message_document_writes_nan_as_text(spark):
    decoded = I.decode_messages(records(spark, ['{"publisher": null, "readings": []}']))
    doc = json.loads(store.export_documents(E.enrich_messages(I.assign_ids(I.valid_messages(decoded))), "api").first().json)
    assert doc["publisher"] is None
    assert doc["stats"] == {"median": "NaN", "mean": "NaN", "sd": "NaN"}
    assert doc["outliers"] == [{"detectionMethod": "local_MedAbsDev", "readings": []}]


def test_generated_messages_are_repeatable_and_in_range(spark):
    a = generate_messages(spark, 500, seed=3, partitions=2).collect()
    b = generate_messages(spark, 500, seed=3, partitions=7).orderBy("message_id").collect()
    assert a == b
    for row in a:
        assert 9 <= len(row.readings) <= 14
        assert all(2 <= x <= 7 or 102 <= x <= 107 for x in row.readings)
        assert row.publisher in {f"publisher-{i}" for i in range(6)}
