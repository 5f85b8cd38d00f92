WITH levels AS (
    SELECT message_id, publisher, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, list_median(readings) AS level
    FROM messages WHERE publisher IS NOT NULL AND len(readings) > 0
), days AS (
    SELECT *, median(level) OVER (PARTITION BY publisher, day) AS day_level FROM levels
), spreads AS (
    SELECT *, median(abs(level - day_level)) OVER (PARTITION BY publisher, day) AS mad FROM days
)
SELECT message_id, publisher, day, level, day_level,
       CASE WHEN mad = 0 THEN 'Infinity'::DOUBLE ELSE abs(level - day_level) / mad END AS score
FROM spreads
WHERE CASE WHEN mad = 0 THEN level <> day_level ELSE abs(level - day_level) / mad > 2 END
