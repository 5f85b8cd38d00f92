SELECT id, publisher, time, readings, outliers, stats FROM stored_results
WHERE id IN (SELECT doc_id FROM api_requests WHERE route = 'by_id' AND doc_id IS NOT NULL)
