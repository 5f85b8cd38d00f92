SELECT count(*) AS rows_before, 0::BIGINT AS rows_after FROM stored_results
