WITH s AS (
  SELECT *, coalesce(len(readings) = len(list_filter(readings, lambda x: x IS NOT NULL AND isfinite(x))), false) AS usable
  FROM stored_results
), m AS (
  SELECT *, len(readings) AS n, CASE WHEN usable AND len(readings) > 0 THEN list_median(readings) ELSE 'NaN'::DOUBLE END AS median FROM s
), k AS (
  SELECT *, CASE WHEN usable AND n > 0 THEN list_median(list_transform(readings, lambda x: abs(x - median))) END AS mad FROM m
)
SELECT id, publisher, time, readings,
       CASE WHEN usable
            THEN [struct_pack(detectionMethod := 'local_MedAbsDev', readings := list_filter(readings, lambda x: CASE WHEN mad = 0 THEN x <> median ELSE abs(x - median) / mad > 2.0 END))]
            ELSE outliers END AS outliers,
       CASE WHEN usable
            THEN struct_pack(median := median,
                             mean := CASE WHEN n = 0 THEN 'NaN'::DOUBLE ELSE list_sum(readings) / n END,
                             sd := CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN n = 1 THEN 0.0 ELSE list_stddev_samp(readings) END)
            ELSE stats END AS stats
FROM k
