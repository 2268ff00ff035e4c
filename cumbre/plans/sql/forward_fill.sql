-- Wind direction carried forward without limit.
SELECT site_id, station_id, ts,
  last_value(wind_dir IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM ({regular_grid})
