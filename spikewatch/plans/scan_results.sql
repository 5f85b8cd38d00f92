SELECT id, publisher, time, readings, outliers, stats FROM stored_results
