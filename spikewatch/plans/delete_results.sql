SELECT id, publisher, time, readings, outliers, stats FROM stored_results
WHERE id NOT IN (SELECT id FROM result_changes WHERE op = 'DELETE')
