-- The latest entry per site (ties to the larger entry_id) expanded to its predictions 1..6 h ahead.
WITH fl AS ({feed_flatten}), latest AS (
  SELECT fl.*, r.predicciones,
    row_number() OVER (PARTITION BY fl.site_id ORDER BY fl.ts DESC, fl.entry_id DESC) AS k
  FROM fl JOIN radiation_feed r USING (entry_id)
), steps AS (
  SELECT l.*, s.step, l.predicciones['prediccion_' || s.step::VARCHAR] AS v
  FROM latest l CROSS JOIN range(1, 7) s(step) WHERE l.k = 1
)
SELECT site_id, step::INT AS step, ts + to_hours(step) AS ts, round(v, 1) AS radiation, round(v * 0.0008, 3) AS solar_kw,
  round(least(v * 0.0008 * 1000 / 800, 2.0), 2) AS rdi,
  CASE WHEN least(v * 0.0008 * 1000 / 800, 2.0) > 1.0 THEN 'green'
       WHEN least(v * 0.0008 * 1000 / 800, 2.0) > 0.6 THEN 'yellow' ELSE 'red' END AS color,
  0.0 AS ramp_prob, kt, temp_c, humidity_pct, cloud_pct, pressure_hpa
FROM steps WHERE v IS NOT NULL
