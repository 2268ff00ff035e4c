-- 95th percentile of training solar above 0.01 per station, hour and month.
SELECT station_id, hour(ts)::INT AS hour, month(ts)::INT AS month, quantile_cont(solar_kw, 0.95) AS envelope, count(*) AS n_rows
FROM ({impute_readings}) WHERE ts < TIMESTAMP '2023-01-01' AND solar_kw > 0.01 GROUP BY ALL
