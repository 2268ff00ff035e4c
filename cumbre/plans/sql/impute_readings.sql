-- The full gap-filling policy per station in time order: linear interpolation
-- (24 rows) of temperature, humidity, radiation and soil; wind speed carried 2 rows
-- then interpolated (8); direction carried without limit; leaf wetness carried 8;
-- rain zero-filled with an indicator; then every measure carried forward 96 rows,
-- backward 96 rows, and remaining gaps set to 0.
WITH g0 AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos FROM ({regular_grid})),
g1 AS (SELECT * REPLACE (last_value(wind_speed_ms IGNORE NULLS) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS wind_speed_ms, last_value(wind_dir IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_dir, last_value(leaf_wetness IGNORE NULLS) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS leaf_wetness, last_value(leaf_wet_minutes IGNORE NULLS) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS leaf_wet_minutes) FROM g0 WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g2a AS (SELECT *, last_value(CASE WHEN temp_c IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_c__pp, last_value(temp_c IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_c__pv, first_value(CASE WHEN temp_c IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_c__np, first_value(temp_c IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_c__nv, last_value(CASE WHEN rh_avg IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_avg__pp, last_value(rh_avg IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_avg__pv, first_value(CASE WHEN rh_avg IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_avg__np, first_value(rh_avg IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_avg__nv, last_value(CASE WHEN rh_max IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_max__pp, last_value(rh_max IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_max__pv, first_value(CASE WHEN rh_max IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_max__np, first_value(rh_max IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_max__nv, last_value(CASE WHEN rh_min IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_min__pp, last_value(rh_min IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_min__pv, first_value(CASE WHEN rh_min IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_min__np, first_value(rh_min IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_min__nv, last_value(CASE WHEN solar_kw IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS solar_kw__pp, last_value(solar_kw IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS solar_kw__pv, first_value(CASE WHEN solar_kw IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS solar_kw__np, first_value(solar_kw IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS solar_kw__nv, last_value(CASE WHEN net_rad_wm2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_rad_wm2__pp, last_value(net_rad_wm2 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_rad_wm2__pv, first_value(CASE WHEN net_rad_wm2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS net_rad_wm2__np, first_value(net_rad_wm2 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS net_rad_wm2__nv, last_value(CASE WHEN soil_moisture_1 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_1__pp, last_value(soil_moisture_1 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_1__pv, first_value(CASE WHEN soil_moisture_1 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_1__np, first_value(soil_moisture_1 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_1__nv, last_value(CASE WHEN soil_moisture_2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_2__pp, last_value(soil_moisture_2 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_2__pv, first_value(CASE WHEN soil_moisture_2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_2__np, first_value(soil_moisture_2 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_2__nv, last_value(CASE WHEN soil_moisture_3 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_3__pp, last_value(soil_moisture_3 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS soil_moisture_3__pv, first_value(CASE WHEN soil_moisture_3 IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_3__np, first_value(soil_moisture_3 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS soil_moisture_3__nv FROM g1 WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g2 AS (SELECT * EXCLUDE (temp_c, temp_c__pp, temp_c__pv, temp_c__np, temp_c__nv, rh_avg, rh_avg__pp, rh_avg__pv, rh_avg__np, rh_avg__nv, rh_max, rh_max__pp, rh_max__pv, rh_max__np, rh_max__nv, rh_min, rh_min__pp, rh_min__pv, rh_min__np, rh_min__nv, solar_kw, solar_kw__pp, solar_kw__pv, solar_kw__np, solar_kw__nv, net_rad_wm2, net_rad_wm2__pp, net_rad_wm2__pv, net_rad_wm2__np, net_rad_wm2__nv, soil_moisture_1, soil_moisture_1__pp, soil_moisture_1__pv, soil_moisture_1__np, soil_moisture_1__nv, soil_moisture_2, soil_moisture_2__pp, soil_moisture_2__pv, soil_moisture_2__np, soil_moisture_2__nv, soil_moisture_3, soil_moisture_3__pp, soil_moisture_3__pv, soil_moisture_3__np, soil_moisture_3__nv), CASE WHEN temp_c IS NOT NULL THEN temp_c WHEN temp_c__pp IS NULL OR pos - temp_c__pp > 24 THEN NULL WHEN temp_c__np IS NULL THEN temp_c__pv ELSE temp_c__pv + (temp_c__nv - temp_c__pv) * (pos - temp_c__pp) / (temp_c__np - temp_c__pp) END AS temp_c, CASE WHEN rh_avg IS NOT NULL THEN rh_avg WHEN rh_avg__pp IS NULL OR pos - rh_avg__pp > 24 THEN NULL WHEN rh_avg__np IS NULL THEN rh_avg__pv ELSE rh_avg__pv + (rh_avg__nv - rh_avg__pv) * (pos - rh_avg__pp) / (rh_avg__np - rh_avg__pp) END AS rh_avg, CASE WHEN rh_max IS NOT NULL THEN rh_max WHEN rh_max__pp IS NULL OR pos - rh_max__pp > 24 THEN NULL WHEN rh_max__np IS NULL THEN rh_max__pv ELSE rh_max__pv + (rh_max__nv - rh_max__pv) * (pos - rh_max__pp) / (rh_max__np - rh_max__pp) END AS rh_max, CASE WHEN rh_min IS NOT NULL THEN rh_min WHEN rh_min__pp IS NULL OR pos - rh_min__pp > 24 THEN NULL WHEN rh_min__np IS NULL THEN rh_min__pv ELSE rh_min__pv + (rh_min__nv - rh_min__pv) * (pos - rh_min__pp) / (rh_min__np - rh_min__pp) END AS rh_min, CASE WHEN solar_kw IS NOT NULL THEN solar_kw WHEN solar_kw__pp IS NULL OR pos - solar_kw__pp > 24 THEN NULL WHEN solar_kw__np IS NULL THEN solar_kw__pv ELSE solar_kw__pv + (solar_kw__nv - solar_kw__pv) * (pos - solar_kw__pp) / (solar_kw__np - solar_kw__pp) END AS solar_kw, CASE WHEN net_rad_wm2 IS NOT NULL THEN net_rad_wm2 WHEN net_rad_wm2__pp IS NULL OR pos - net_rad_wm2__pp > 24 THEN NULL WHEN net_rad_wm2__np IS NULL THEN net_rad_wm2__pv ELSE net_rad_wm2__pv + (net_rad_wm2__nv - net_rad_wm2__pv) * (pos - net_rad_wm2__pp) / (net_rad_wm2__np - net_rad_wm2__pp) END AS net_rad_wm2, CASE WHEN soil_moisture_1 IS NOT NULL THEN soil_moisture_1 WHEN soil_moisture_1__pp IS NULL OR pos - soil_moisture_1__pp > 24 THEN NULL WHEN soil_moisture_1__np IS NULL THEN soil_moisture_1__pv ELSE soil_moisture_1__pv + (soil_moisture_1__nv - soil_moisture_1__pv) * (pos - soil_moisture_1__pp) / (soil_moisture_1__np - soil_moisture_1__pp) END AS soil_moisture_1, CASE WHEN soil_moisture_2 IS NOT NULL THEN soil_moisture_2 WHEN soil_moisture_2__pp IS NULL OR pos - soil_moisture_2__pp > 24 THEN NULL WHEN soil_moisture_2__np IS NULL THEN soil_moisture_2__pv ELSE soil_moisture_2__pv + (soil_moisture_2__nv - soil_moisture_2__pv) * (pos - soil_moisture_2__pp) / (soil_moisture_2__np - soil_moisture_2__pp) END AS soil_moisture_2, CASE WHEN soil_moisture_3 IS NOT NULL THEN soil_moisture_3 WHEN soil_moisture_3__pp IS NULL OR pos - soil_moisture_3__pp > 24 THEN NULL WHEN soil_moisture_3__np IS NULL THEN soil_moisture_3__pv ELSE soil_moisture_3__pv + (soil_moisture_3__nv - soil_moisture_3__pv) * (pos - soil_moisture_3__pp) / (soil_moisture_3__np - soil_moisture_3__pp) END AS soil_moisture_3 FROM g2a),
g3a AS (SELECT *, last_value(CASE WHEN wind_speed_ms IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_ms__pp, last_value(wind_speed_ms IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_ms__pv, first_value(CASE WHEN wind_speed_ms IS NOT NULL THEN pos END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_ms__np, first_value(wind_speed_ms IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_ms__nv FROM g2 WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g3 AS (SELECT * EXCLUDE (wind_speed_ms, wind_speed_ms__pp, wind_speed_ms__pv, wind_speed_ms__np, wind_speed_ms__nv), CASE WHEN wind_speed_ms IS NOT NULL THEN wind_speed_ms WHEN wind_speed_ms__pp IS NULL OR pos - wind_speed_ms__pp > 8 THEN NULL WHEN wind_speed_ms__np IS NULL THEN wind_speed_ms__pv ELSE wind_speed_ms__pv + (wind_speed_ms__nv - wind_speed_ms__pv) * (pos - wind_speed_ms__pp) / (wind_speed_ms__np - wind_speed_ms__pp) END AS wind_speed_ms FROM g3a),
g4 AS (SELECT * REPLACE (coalesce(rain_mm, 0.0) AS rain_mm), (rain_mm IS NULL)::INT AS rain_missing FROM g3),
g5 AS (SELECT * REPLACE (last_value(temp_c IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS temp_c, last_value(rh_avg IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS rh_avg, last_value(rh_max IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS rh_max, last_value(rh_min IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS rh_min, last_value(solar_kw IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS solar_kw, last_value(net_rad_wm2 IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS net_rad_wm2, last_value(wind_speed_ms IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS wind_speed_ms, last_value(wind_dir IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS wind_dir, last_value(soil_moisture_1 IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS soil_moisture_1, last_value(soil_moisture_2 IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS soil_moisture_2, last_value(soil_moisture_3 IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS soil_moisture_3, last_value(leaf_wetness IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS leaf_wetness, last_value(leaf_wet_minutes IGNORE NULLS) OVER (w ROWS BETWEEN 96 PRECEDING AND CURRENT ROW) AS leaf_wet_minutes) FROM g4 WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
g6 AS (SELECT * REPLACE (first_value(temp_c IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS temp_c, first_value(rh_avg IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS rh_avg, first_value(rh_max IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS rh_max, first_value(rh_min IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS rh_min, first_value(solar_kw IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS solar_kw, first_value(net_rad_wm2 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS net_rad_wm2, first_value(wind_speed_ms IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS wind_speed_ms, first_value(wind_dir IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS wind_dir, first_value(soil_moisture_1 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS soil_moisture_1, first_value(soil_moisture_2 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS soil_moisture_2, first_value(soil_moisture_3 IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS soil_moisture_3, first_value(leaf_wetness IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS leaf_wetness, first_value(leaf_wet_minutes IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 96 FOLLOWING) AS leaf_wet_minutes) FROM g5 WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT site_id, station_id, ts, rain_mm, coalesce(temp_c, 0.0) AS temp_c, coalesce(rh_avg, 0.0) AS rh_avg, coalesce(rh_max, 0.0) AS rh_max, coalesce(rh_min, 0.0) AS rh_min, coalesce(solar_kw, 0.0) AS solar_kw, coalesce(net_rad_wm2, 0.0) AS net_rad_wm2, coalesce(wind_speed_ms, 0.0) AS wind_speed_ms, coalesce(wind_dir, 0.0) AS wind_dir, coalesce(soil_moisture_1, 0.0) AS soil_moisture_1, coalesce(soil_moisture_2, 0.0) AS soil_moisture_2, coalesce(soil_moisture_3, 0.0) AS soil_moisture_3, coalesce(leaf_wetness, 0.0) AS leaf_wetness, coalesce(leaf_wet_minutes, 0.0) AS leaf_wet_minutes, rain_missing FROM g6
