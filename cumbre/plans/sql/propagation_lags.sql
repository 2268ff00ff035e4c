-- Best lag per pair (ties to the smallest), minutes, correlation, distance and speed.
WITH b AS (SELECT site_id, station_a, station_b, arg_max(lag_steps, (r, -lag_steps)) AS lag_steps, max(r) AS r FROM ({cross_correlation}) GROUP BY ALL),
d AS (SELECT site_id, station_a, station_b, any_value(distance_km) AS distance_km FROM station_pairs GROUP BY ALL)
SELECT b.site_id, b.station_a, b.station_b, b.lag_steps::BIGINT AS lag_steps, (15 * b.lag_steps)::BIGINT AS lag_min,
  round(b.r, 3) AS correlation, d.distance_km,
  CASE WHEN b.lag_steps <> 0 THEN round(d.distance_km / (15 * b.lag_steps / 60.0), 1) END AS speed_km_h
FROM b LEFT JOIN d USING (site_id, station_a, station_b)
