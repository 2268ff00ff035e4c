-- Zero to four cross-station alerts per site step.
WITH k AS (SELECT * FROM ({kt_rows})), c AS (SELECT site_id, ts, temp_c AS ct, elevation_m AS cz FROM k WHERE position = 1),
d AS (SELECT k.*, CASE WHEN k.position <> 1 THEN k.temp_c - (c.ct - 6.5 * (k.elevation_m - c.cz) / 1000.0) END AS deviation FROM k LEFT JOIN c USING (site_id, ts)),
w AS (
  SELECT site_id, ts, max(ramp_15m) FILTER (WHERE position = 1) AS coast_ramp, max(ramp_15m) FILTER (WHERE position = 2) AS mid_ramp,
    max(deviation) FILTER (WHERE position = 4) AS summit_dev,
    max(rh_avg) FILTER (WHERE position = 4) - max(rh_avg) FILTER (WHERE position = 1) AS rh_gradient
  FROM d GROUP BY site_id, ts
), lg AS (
  SELECT l.site_id, max(l.lag_min) FILTER (WHERE a.position = 1 AND b.position = 4) AS lag_cs,
    max(l.lag_min) FILTER (WHERE a.position = 2 AND b.position = 4) AS lag_ms
  FROM ({propagation_lags}) l JOIN stations a ON a.station_id = l.station_a JOIN stations b ON b.station_id = l.station_b GROUP BY l.site_id
), x AS (SELECT w.*, lg.lag_cs, lg.lag_ms FROM w LEFT JOIN lg USING (site_id))
SELECT site_id, ts, 1 AS rule, 'coast_ramp' AS event, 'warning' AS severity, coalesce(lag_cs, 45)::BIGINT AS eta_min, 0.78::DOUBLE AS confidence FROM x WHERE coast_ramp < -0.3
UNION ALL SELECT site_id, ts, 2, 'summit_inversion', 'info', 0, 0.65::DOUBLE FROM x WHERE summit_dev > 1.5
UNION ALL SELECT site_id, ts, 3, 'humidity_gradient', 'info', 30, 0.60::DOUBLE FROM x WHERE rh_gradient > 20
UNION ALL SELECT site_id, ts, 4, 'mid_ramp', 'warning', coalesce(lag_ms, 28)::BIGINT, 0.82::DOUBLE FROM x WHERE mid_ramp < -0.3
