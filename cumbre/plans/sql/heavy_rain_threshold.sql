-- Per site, the 95th percentile of wet training steps at the summit.
SELECT site_id, quantile_cont(rain_mm, 0.95) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND rain_mm > 0) AS threshold,
  count(*) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND rain_mm > 0) AS n_wet
FROM ({imputed_positions}) WHERE position = 4 GROUP BY site_id
