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
, det AS (
  SELECT k.message_id,
         list(struct_pack(detectionMethod := c.method,
                          readings := list_filter(k.readings, lambda x: CASE WHEN k.mad = 0 THEN x <> k.median
                                                                      ELSE abs(x - k.median) / k.mad > c.threshold END))
              ORDER BY c.position) AS outliers
  FROM k, detector_config c
  GROUP BY k.message_id
)
SELECT message_id, outliers FROM det
