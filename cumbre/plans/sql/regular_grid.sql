-- Every listed station of a site on the site's complete 15-minute grid, with its readings.
WITH r AS ({clean_readings}), span AS (SELECT site_id, min(ts) AS a, max(ts) AS b FROM r GROUP BY site_id),
g AS (
  SELECT s.site_id, s.station_id, unnest(generate_series(span.a, span.b, INTERVAL 15 MINUTE)) AS ts
  FROM stations s JOIN span USING (site_id)
)
SELECT g.site_id, g.station_id, g.ts, r.rain_mm, r.temp_c, r.rh_avg, r.rh_max, r.rh_min, r.solar_kw, r.net_rad_wm2,
  r.wind_speed_ms, r.wind_dir, r.soil_moisture_1, r.soil_moisture_2, r.soil_moisture_3, r.leaf_wetness, r.leaf_wet_minutes
FROM g LEFT JOIN r ON r.station_id = g.station_id AND r.ts = g.ts
