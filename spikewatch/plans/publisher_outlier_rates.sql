SELECT publisher,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS messages,
       sum(coalesce(len(readings), 0))::BIGINT AS readings,
       sum(coalesce(len(list_filter(outliers, lambda o: o.detectionMethod = 'local_MedAbsDev')[1].readings), 0))::BIGINT AS flagged,
       CASE WHEN sum(coalesce(len(readings), 0)) > 0
            THEN sum(coalesce(len(list_filter(outliers, lambda o: o.detectionMethod = 'local_MedAbsDev')[1].readings), 0))
                 / sum(coalesce(len(readings), 0)) END AS flagged_share
FROM stored_results
GROUP BY ALL
