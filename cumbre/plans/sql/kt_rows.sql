-- Imputed readings with the training clear-sky envelope, clear-sky index, ramps and spreads.
WITH i AS ({imputed_positions}), env AS (
  SELECT station_id, hour(ts) AS h, month(ts) AS mo, quantile_cont(solar_kw, 0.95) AS envelope, count(*) AS n_rows
  FROM i WHERE ts < TIMESTAMP '2023-01-01' AND solar_kw > 0.01 GROUP BY ALL
), k AS (
  SELECT i.*, env.envelope, greatest(coalesce(env.envelope, 0.01), 0.01) AS clearsky
  FROM i LEFT JOIN env ON env.station_id = i.station_id AND env.h = hour(i.ts) AND env.mo = month(i.ts)
), k2 AS (
  SELECT *, CASE WHEN solar_kw / clearsky < 0 THEN 0.0 WHEN solar_kw / clearsky > 1.5 THEN 1.5 ELSE solar_kw / clearsky END AS kt FROM k
)
SELECT *, kt - lag(kt, 1) OVER w AS ramp_15m, kt - lag(kt, 2) OVER w AS ramp_30m, kt - lag(kt, 4) OVER w AS ramp_1h,
  stddev_samp(kt) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS std_1h,
  stddev_samp(kt) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS std_3h
FROM k2 WINDOW w AS (PARTITION BY station_id ORDER BY ts)
