SELECT publisher, id, time, readings, outliers, stats FROM (
  SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY time DESC NULLS LAST, id) AS rn
  FROM stored_results WHERE publisher IS NOT NULL
) WHERE rn = 1
