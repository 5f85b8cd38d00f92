SELECT r.request_id, s.id IS NOT NULL AS found, s.id, s.publisher, s.time, s.readings, s.outliers, s.stats
FROM api_requests r LEFT JOIN stored_results s ON s.id = r.doc_id
WHERE r.route = 'by_id'
