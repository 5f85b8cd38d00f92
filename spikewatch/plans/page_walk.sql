SELECT id, (place // 1000)::INTEGER AS page, (place % 1000)::INTEGER AS slot FROM (
  SELECT id, row_number() OVER (ORDER BY time ASC NULLS FIRST, id) - 1 AS place FROM stored_results
)
