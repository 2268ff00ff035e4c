-- Temperature carried backward up to 96 rows.
SELECT site_id, station_id, ts,
  first_value(temp_c IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS value
FROM ({regular_grid})
