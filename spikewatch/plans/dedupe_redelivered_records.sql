SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", count(*) AS copies
FROM raw_records GROUP BY topic, "partition", "offset"
