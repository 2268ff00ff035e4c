-- Normalised cross-correlation of training solar per station pair at lags 0..16.
WITH i AS (SELECT station_id, ts, solar_kw FROM ({impute_readings}) WHERE ts < TIMESTAMP '2023-01-01' AND solar_kw IS NOT NULL),
s AS (
  SELECT p.site_id, p.station_a, p.station_b, a.ts, a.solar_kw AS a, b.solar_kw AS b
  FROM (SELECT DISTINCT site_id, station_a, station_b FROM station_pairs) p
  JOIN i a ON a.station_id = p.station_a JOIN i b ON b.station_id = p.station_b AND b.ts = a.ts
), st AS (
  SELECT site_id, station_a, station_b, count(*) AS n, avg(a) AS ma, avg(b) AS mb, stddev_samp(a) AS sa, stddev_samp(b) AS sb
  FROM s GROUP BY ALL HAVING count(*) >= 100
), c AS (
  SELECT s.*, st.n, st.sa, st.sb, s.a - st.ma AS ac, s.b - st.mb AS bc,
    row_number() OVER (PARTITION BY s.site_id, s.station_a, s.station_b ORDER BY s.ts) AS pos
  FROM s JOIN st USING (site_id, station_a, station_b)
), k AS (SELECT unnest(range(0, 17)) AS lag_steps)
SELECT x.site_id, x.station_a, x.station_b, k.lag_steps::INT AS lag_steps, any_value(x.n) AS n,
  CASE WHEN any_value(x.n * x.sa * x.sb) = 0 THEN sum(y.ac * x.bc) ELSE sum(y.ac * x.bc) / any_value(x.n * x.sa * x.sb) END AS r
FROM c x CROSS JOIN k
LEFT JOIN c y ON y.site_id = x.site_id AND y.station_a = x.station_a AND y.station_b = x.station_b AND y.pos = x.pos + k.lag_steps
GROUP BY x.site_id, x.station_a, x.station_b, k.lag_steps
