WITH gaps AS (
    SELECT publisher, time AS last_seen, lead(time) OVER (PARTITION BY publisher ORDER BY time) AS resumed_at
    FROM (SELECT DISTINCT publisher, time FROM messages WHERE publisher IS NOT NULL)
), ended AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(time) FROM messages))) - epoch_us(last_seen) AS silent FROM gaps
)
SELECT publisher, last_seen, resumed_at, silent / 1e6 AS silent_seconds FROM ended WHERE silent > 86400000000
