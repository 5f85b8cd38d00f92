SELECT * FROM (
  SELECT id, publisher, time, readings, outliers, stats,
         len(list_filter(outliers, lambda o: o.detectionMethod = 'local_MedAbsDev')[1].readings)::INTEGER AS flagged
  FROM stored_results
) WHERE flagged > 0
