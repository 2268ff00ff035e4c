-- Display heuristics: ramp probability from the one-step kt change, rain probability from rain.
SELECT station_id, ts,
  CASE WHEN ramp_15m IS NULL THEN NULL WHEN -2 * ramp_15m < 0 THEN 0.0 WHEN -2 * ramp_15m > 1 THEN 1.0 ELSE -2 * ramp_15m END AS ramp_prob,
  least(rain_mm / 2, 1.0) AS rain_prob
FROM ({kt_rows})
