WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM raw_records
  WHERE topic IN ('plant.readings', 'plant.readings.backfill', 'lab.readings')
), p AS (
  SELECT topic, value, count(*) AS n FROM r GROUP BY topic, value
)
SELECT topic, sum(n)::BIGINT AS records, count(value) AS distinct_payloads,
       sum(CASE WHEN n > 1 AND value IS NOT NULL THEN n ELSE 0 END)::BIGINT AS retried_records
FROM p GROUP BY topic
