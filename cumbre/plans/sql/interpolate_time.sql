-- Temperature in the irregular readings: the first 24 rows of each gap weighted by elapsed time.
WITH g AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos FROM ({clean_readings})), e AS (
  SELECT *,
    last_value(CASE WHEN temp_c IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    last_value(CASE WHEN temp_c IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(temp_c IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN temp_c IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(temp_c IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g
)
SELECT site_id, station_id, ts, CASE WHEN temp_c IS NOT NULL THEN temp_c WHEN pp IS NULL OR pos - pp > 24 THEN NULL
  WHEN nt IS NULL THEN pv ELSE pv + (nv - pv) * ((epoch(ts) - epoch(pt)) / (epoch(nt) - epoch(pt))) END AS value
FROM e
