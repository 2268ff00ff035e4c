-- Per station and day: readings cleaned from the lines received before 06:00 of the next day, and from all lines.
WITH intime AS (
  SELECT * EXCLUDE (time_status, ts) FROM ({parsed_lines})
  WHERE time_status = 'ok' AND received_at < date_trunc('day', ts) + INTERVAL 30 HOUR
), known AS (
  WITH logger_rows AS (SELECT * FROM intime) SELECT * FROM ({clean_readings})
), final AS (SELECT * FROM ({clean_readings})),
j AS (
  SELECT f.*, k.ts IS NOT NULL AS in_time, k.rain_mm AS known_rain, k.temp_c AS known_temp,
    (f.rain_mm, f.temp_c, f.rh_avg, f.rh_max, f.rh_min, f.solar_kw, f.net_rad_wm2, f.wind_speed_ms, f.wind_dir,
     f.soil_moisture_1, f.soil_moisture_2, f.soil_moisture_3, f.leaf_wetness, f.leaf_wet_minutes)
    IS DISTINCT FROM
    (k.rain_mm, k.temp_c, k.rh_avg, k.rh_max, k.rh_min, k.solar_kw, k.net_rad_wm2, k.wind_speed_ms, k.wind_dir,
     k.soil_moisture_1, k.soil_moisture_2, k.soil_moisture_3, k.leaf_wetness, k.leaf_wet_minutes) AS differs
  FROM final f LEFT JOIN known k USING (station_id, ts)
)
SELECT max(site_id) AS site_id, station_id, ts::DATE AS day,
  count(*) FILTER (WHERE in_time) AS n_known, count(*) AS n_final,
  count(*) FILTER (WHERE NOT in_time) AS n_added, count(*) FILTER (WHERE in_time AND differs) AS n_corrected,
  coalesce(sum(known_rain), 0) AS rain_known, coalesce(sum(rain_mm), 0) AS rain_final,
  avg(known_temp) AS temp_known, avg(temp_c) AS temp_final
FROM j GROUP BY station_id, day
