SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY publisher ASC NULLS FIRST, time DESC NULLS LAST, id) - 1) AS place, id, publisher, time, readings, outliers, stats
  FROM stored_results
) WHERE place >= 40 AND place < 60
