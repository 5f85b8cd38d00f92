WITH log AS (
  SELECT * FROM result_changes WHERE op IN ('POST','PUT','PATCH','DELETE')
), resets AS (
  SELECT id, arg_max(op, change_id) AS last_op FROM log WHERE op IN ('POST', 'PUT', 'DELETE') GROUP BY id
), decided AS (
  SELECT id, field, arg_max(v, change_id) AS v FROM (
    SELECT id, change_id, 'publisher' AS field,
           struct_pack(publisher := CASE WHEN op = 'PATCH' OR list_contains(set_fields, 'publisher') THEN publisher END,
                       time := NULL::TIMESTAMPTZ, readings := NULL::DOUBLE[], outliers := NULL::STRUCT(detectionMethod VARCHAR, readings DOUBLE[])[],
                       stats := NULL::STRUCT(median DOUBLE, mean DOUBLE, sd DOUBLE)) AS v
    FROM log WHERE op IN ('POST', 'PUT', 'DELETE') OR list_contains(set_fields, 'publisher')
    UNION ALL
    SELECT id, change_id, 'time', struct_pack(publisher := NULL::VARCHAR,
           time := CASE WHEN op = 'PATCH' OR list_contains(set_fields, 'time') THEN time END,
           readings := NULL::DOUBLE[], outliers := NULL::STRUCT(detectionMethod VARCHAR, readings DOUBLE[])[],
           stats := NULL::STRUCT(median DOUBLE, mean DOUBLE, sd DOUBLE))
    FROM log WHERE op IN ('POST', 'PUT', 'DELETE') OR list_contains(set_fields, 'time')
    UNION ALL
    SELECT id, change_id, 'readings', struct_pack(publisher := NULL::VARCHAR, time := NULL::TIMESTAMPTZ,
           readings := CASE WHEN op = 'PATCH' OR list_contains(set_fields, 'readings') THEN readings END,
           outliers := NULL::STRUCT(detectionMethod VARCHAR, readings DOUBLE[])[], stats := NULL::STRUCT(median DOUBLE, mean DOUBLE, sd DOUBLE))
    FROM log WHERE op IN ('POST', 'PUT', 'DELETE') OR list_contains(set_fields, 'readings')
    UNION ALL
    SELECT id, change_id, 'outliers', struct_pack(publisher := NULL::VARCHAR, time := NULL::TIMESTAMPTZ, readings := NULL::DOUBLE[],
           outliers := CASE WHEN op = 'PATCH' OR list_contains(set_fields, 'outliers') THEN outliers END,
           stats := NULL::STRUCT(median DOUBLE, mean DOUBLE, sd DOUBLE))
    FROM log WHERE op IN ('POST', 'PUT', 'DELETE') OR list_contains(set_fields, 'outliers')
    UNION ALL
    SELECT id, change_id, 'stats', struct_pack(publisher := NULL::VARCHAR, time := NULL::TIMESTAMPTZ, readings := NULL::DOUBLE[],
           outliers := NULL::STRUCT(detectionMethod VARCHAR, readings DOUBLE[])[],
           stats := CASE WHEN op = 'PATCH' OR list_contains(set_fields, 'stats') THEN stats END)
    FROM log WHERE op IN ('POST', 'PUT', 'DELETE') OR list_contains(set_fields, 'stats')
  ) GROUP BY id, field
), ids AS (
  SELECT id FROM stored_results UNION SELECT id FROM log
)
SELECT i.id,
  CASE WHEN dp.id IS NOT NULL THEN dp.v.publisher ELSE s.publisher END AS publisher,
  CASE WHEN dt.id IS NOT NULL THEN dt.v.time ELSE s.time END AS time,
  CASE WHEN dr.id IS NOT NULL THEN dr.v.readings ELSE s.readings END AS readings,
  CASE WHEN dz.id IS NOT NULL THEN dz.v.outliers ELSE s.outliers END AS outliers,
  CASE WHEN ds.id IS NOT NULL THEN ds.v.stats ELSE s.stats END AS stats
FROM ids i
LEFT JOIN stored_results s ON s.id = i.id
LEFT JOIN resets r ON r.id = i.id
LEFT JOIN decided dp ON dp.id = i.id AND dp.field = 'publisher'
LEFT JOIN decided dt ON dt.id = i.id AND dt.field = 'time'
LEFT JOIN decided dr ON dr.id = i.id AND dr.field = 'readings'
LEFT JOIN decided dz ON dz.id = i.id AND dz.field = 'outliers'
LEFT JOIN decided ds ON ds.id = i.id AND ds.field = 'stats'
WHERE CASE WHEN r.id IS NOT NULL THEN r.last_op IN ('POST', 'PUT') ELSE s.id IS NOT NULL END
