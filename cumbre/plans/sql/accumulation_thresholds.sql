-- Wet future-total statistics at the summit in training and the threshold max(p95, 2).
WITH f AS (SELECT * FROM ({future_sums}) WHERE position = 4), s AS (
  SELECT site_id, horizon, count(*) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND future_sum > 0) AS n_wet,
    avg(future_sum) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND future_sum > 0) AS mean,
    quantile_cont(future_sum, 0.5) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND future_sum > 0) AS median,
    quantile_cont(future_sum, 0.95) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND future_sum > 0) AS p95,
    quantile_cont(future_sum, 0.99) FILTER (WHERE ts < TIMESTAMP '2023-01-01' AND future_sum > 0) AS p99
  FROM f GROUP BY ALL
)
SELECT *, coalesce(greatest(p95, 2.0), 2.0) AS threshold FROM s
