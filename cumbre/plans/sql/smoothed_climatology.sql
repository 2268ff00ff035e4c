-- Smoothed training day-of-year temperature mean and spread, gaps filled from the next then previous day.
WITH r AS (
  SELECT station_id, dayofyear(ts)::INT AS doy, avg(temp_c) AS m, stddev_samp(temp_c) AS s
  FROM ({impute_readings}) WHERE ts < TIMESTAMP '2023-01-01' GROUP BY ALL
), sm AS (
  SELECT station_id, doy,
    CASE WHEN count(m) OVER w >= 5 THEN avg(m) OVER w END AS ms, CASE WHEN count(s) OVER w >= 5 THEN avg(s) OVER w END AS ss
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY doy ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
), b AS (
  SELECT station_id, doy,
    first_value(ms IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY doy ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mb,
    first_value(ss IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY doy ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS sb
  FROM sm
)
SELECT station_id, doy,
  last_value(mb IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY doy ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clim_mean,
  last_value(sb IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY doy ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clim_std
FROM b
