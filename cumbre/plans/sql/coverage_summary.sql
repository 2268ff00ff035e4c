-- Readings, span, expected steps, coverage and never-filled measures per station.
WITH r AS ({clean_readings}), a AS (
  SELECT site_id, station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    list_sort(list_filter([
      CASE WHEN count(rain_mm) = 0 THEN 'rain_mm' END, CASE WHEN count(temp_c) = 0 THEN 'temp_c' END,
      CASE WHEN count(rh_avg) = 0 THEN 'rh_avg' END, CASE WHEN count(rh_max) = 0 THEN 'rh_max' END,
      CASE WHEN count(rh_min) = 0 THEN 'rh_min' END, CASE WHEN count(solar_kw) = 0 THEN 'solar_kw' END,
      CASE WHEN count(net_rad_wm2) = 0 THEN 'net_rad_wm2' END, CASE WHEN count(wind_speed_ms) = 0 THEN 'wind_speed_ms' END,
      CASE WHEN count(wind_dir) = 0 THEN 'wind_dir' END, CASE WHEN count(soil_moisture_1) = 0 THEN 'soil_moisture_1' END,
      CASE WHEN count(soil_moisture_2) = 0 THEN 'soil_moisture_2' END, CASE WHEN count(soil_moisture_3) = 0 THEN 'soil_moisture_3' END,
      CASE WHEN count(leaf_wetness) = 0 THEN 'leaf_wetness' END, CASE WHEN count(leaf_wet_minutes) = 0 THEN 'leaf_wet_minutes' END
    ], lambda x: x IS NOT NULL)) AS absent_measures
  FROM r GROUP BY site_id, station_id
)
SELECT site_id, station_id, n_rows, first_ts, last_ts,
  ((epoch(last_ts) - epoch(first_ts)) / 900 + 1)::BIGINT AS n_expected,
  100.0 * n_rows / ((epoch(last_ts) - epoch(first_ts)) / 900 + 1) AS coverage_pct, absent_measures
FROM a
