SELECT publisher, (row_number() OVER (ORDER BY publisher))::INTEGER AS position
FROM (SELECT DISTINCT publisher FROM stored_results WHERE publisher IS NOT NULL)
