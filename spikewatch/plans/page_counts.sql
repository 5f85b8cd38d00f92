SELECT 20 AS size, count(*) AS total_elements, ceil(count(*) / 20)::BIGINT AS total_pages FROM stored_results
