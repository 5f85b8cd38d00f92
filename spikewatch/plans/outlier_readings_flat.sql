WITH s AS (
  SELECT *, len(readings) AS n, list_sort(readings) AS srt FROM messages
), m AS (
  SELECT *, CASE WHEN n = 0 THEN 'NaN'::DOUBLE
              ELSE srt[(n - 1) // 2 + 1] + 0.5 * (srt[n // 2 + 1] - srt[(n - 1) // 2 + 1]) END AS median
  FROM s
), d AS (
  SELECT *, list_sort(list_transform(readings, lambda x: abs(x - median))) AS dev FROM m
), k AS (
  SELECT *, CASE WHEN n = 0 THEN 'NaN'::DOUBLE
              ELSE dev[(n - 1) // 2 + 1] + 0.5 * (dev[n // 2 + 1] - dev[(n - 1) // 2 + 1]) END AS mad,
         CASE WHEN n = 0 THEN 'NaN'::DOUBLE ELSE list_sum(readings) / n END AS mean,
         CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN n = 1 THEN 0.0 ELSE list_stddev_samp(readings) END AS sd
  FROM d
)
, f AS (
  SELECT message_id, publisher, time, median, mad, unnest(readings) AS reading,
         unnest(generate_series(0, n - 1)) AS position
  FROM k WHERE n > 0
)
SELECT message_id, publisher, time, position::INTEGER AS position, reading,
       CASE WHEN mad = 0 THEN 'Infinity'::DOUBLE ELSE abs(reading - median) / mad END AS score
FROM f
WHERE CASE WHEN mad = 0 THEN reading <> median ELSE abs(reading - median) / mad > 2.0 END
