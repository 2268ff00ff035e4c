-- Trailing 4, 12 and 24 row statistics, one row per station, ts and window.
WITH i AS ({impute_readings})
SELECT station_id, ts, '1h' AS "window", sum(rain_mm) OVER w AS rain_sum, avg(temp_c) OVER w AS temp_mean, stddev_samp(temp_c) OVER w AS temp_std,
  avg(wind_speed_ms) OVER w AS wind_mean, avg(rh_avg) OVER w AS rh_mean FROM i WINDOW w AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT station_id, ts, '3h', sum(rain_mm) OVER w, avg(temp_c) OVER w, stddev_samp(temp_c) OVER w, avg(wind_speed_ms) OVER w, avg(rh_avg) OVER w
FROM i WINDOW w AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT station_id, ts, '6h', sum(rain_mm) OVER w, avg(temp_c) OVER w, stddev_samp(temp_c) OVER w, avg(wind_speed_ms) OVER w, avg(rh_avg) OVER w
FROM i WINDOW w AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
