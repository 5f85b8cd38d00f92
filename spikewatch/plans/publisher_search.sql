SELECT *, ceil(total_elements / 20)::BIGINT AS total_pages FROM (
  SELECT (row_number() OVER (ORDER BY time DESC NULLS LAST, id) - 1) AS place, id, publisher, time, readings, outliers, stats,
         count(*) OVER () AS total_elements
  FROM stored_results WHERE publisher = (SELECT publisher FROM stored_results WHERE publisher IS NOT NULL GROUP BY publisher ORDER BY count(*) DESC, publisher LIMIT 1)
) WHERE place < 20
