SELECT *, ceil(total_elements / 50)::BIGINT AS total_pages, 3 AS number, 50 AS size FROM (
  SELECT (row_number() OVER (ORDER BY stats.mean DESC NULLS LAST, id) - 1) AS place, id, publisher, time, readings, outliers, stats,
         count(*) OVER () AS total_elements
  FROM stored_results
) WHERE place >= 150 AND place < 200
