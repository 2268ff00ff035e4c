-- Percent missing per station, measure and Monday-to-Sunday week (labelled by its Sunday).
WITH g AS ({regular_grid}), g2 AS (SELECT station_id, ts, rain_mm, temp_c, rh_avg, rh_max, rh_min, solar_kw, net_rad_wm2, wind_speed_ms, wind_dir, soil_moisture_1, soil_moisture_2, soil_moisture_3, leaf_wetness, leaf_wet_minutes FROM g),
l AS (
  SELECT * FROM g2 UNPIVOT INCLUDE NULLS (v FOR measure IN (rain_mm, temp_c, rh_avg, rh_max, rh_min, solar_kw, net_rad_wm2, wind_speed_ms, wind_dir, soil_moisture_1, soil_moisture_2, soil_moisture_3, leaf_wetness, leaf_wet_minutes))
)
SELECT station_id, measure, (ts::DATE + ((7 - isodow(ts::DATE)) % 7)::INTEGER)::DATE AS week_end,
  100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS missing_pct
FROM l GROUP BY ALL
