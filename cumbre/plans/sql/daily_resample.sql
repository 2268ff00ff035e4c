-- Daily mean temperature and rain total per station, every day from first to last reading.
WITH r AS ({clean_readings}), d AS (
  SELECT station_id, ts::DATE AS day, avg(temp_c) AS temp_mean, sum(rain_mm) AS rain, count(*) AS n FROM r GROUP BY ALL
), s AS (
  SELECT station_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY station_id
)
SELECT s.station_id, s.day, d.temp_mean, coalesce(d.rain, 0.0) AS rain_total, coalesce(d.n, 0)::BIGINT AS n_readings
FROM s LEFT JOIN d USING (station_id, day)
