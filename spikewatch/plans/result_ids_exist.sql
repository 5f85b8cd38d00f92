SELECT r.doc_id, EXISTS (SELECT 1 FROM stored_results s WHERE s.id = r.doc_id) AS "exists", count(*) AS requests
FROM api_requests r
WHERE r.route = 'by_id' AND r.doc_id IS NOT NULL
GROUP BY r.doc_id
