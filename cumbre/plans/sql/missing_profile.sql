-- Missing count and percent per station and measure on the grid.
WITH g AS ({regular_grid}), g2 AS (SELECT site_id, station_id, ts, rain_mm, temp_c, rh_avg, rh_max, rh_min, solar_kw, net_rad_wm2, wind_speed_ms, wind_dir, soil_moisture_1, soil_moisture_2, soil_moisture_3, leaf_wetness, leaf_wet_minutes FROM g),
l AS (
  SELECT * FROM g2 UNPIVOT INCLUDE NULLS (v FOR measure IN (rain_mm, temp_c, rh_avg, rh_max, rh_min, solar_kw, net_rad_wm2, wind_speed_ms, wind_dir, soil_moisture_1, soil_moisture_2, soil_moisture_3, leaf_wetness, leaf_wet_minutes))
)
SELECT site_id, station_id, measure, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
  100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS missing_pct
FROM l GROUP BY ALL
