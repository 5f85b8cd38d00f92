SELECT id, publisher, time, readings, outliers, stats FROM stored_results WHERE publisher = (SELECT publisher FROM stored_results WHERE publisher IS NOT NULL GROUP BY publisher ORDER BY count(*) DESC, publisher LIMIT 1)
