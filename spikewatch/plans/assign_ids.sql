SELECT topic, "partition", "offset", substr(sha256(topic || ':' || "partition" || ':' || "offset"), 1, 24) AS id
FROM (SELECT DISTINCT topic, "partition", "offset" FROM raw_records)
