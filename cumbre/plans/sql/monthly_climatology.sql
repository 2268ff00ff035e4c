-- Rain per year and mean temperature per station and calendar month.
WITH r AS ({clean_readings}), y AS (SELECT station_id, count(DISTINCT year(ts)) AS n_years FROM r GROUP BY station_id)
SELECT station_id, month(ts)::INT AS month, sum(rain_mm) / any_value(n_years) AS rain_per_year, avg(temp_c) AS temp_mean
FROM r JOIN y USING (station_id) GROUP BY station_id, month(ts)
