SELECT key, value, topic, "partition", "offset", "timestamp" FROM raw_records
WHERE topic IN ('plant.readings', 'plant.readings.backfill', 'lab.readings')
