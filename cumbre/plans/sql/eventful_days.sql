-- Per site, the test day with the most summit ramp activity, else the day of the middle test row
-- (or of the middle of the last 5760 rows without test rows).
WITH k AS (SELECT * FROM ({kt_rows}) WHERE position = 4),
t AS (SELECT * FROM k WHERE ts >= TIMESTAMP '2024-07-01'),
d AS (
  SELECT site_id, ts::DATE AS day, count(*) AS n, count(*) FILTER (WHERE ramp_15m < -0.3) AS ramps, max(solar_kw) AS smax, stddev_samp(solar_kw) AS sd
  FROM t WHERE hour(ts) * 60 + minute(ts) BETWEEN 360 AND 1080 GROUP BY ALL
), c AS (SELECT site_id, day, 10.0 * ramps + coalesce(sd, 0.0) AS score FROM d WHERE n >= 20 AND ramps >= 1 AND smax > 0.3),
best AS (SELECT site_id, arg_min(day, (-score, day)) AS day, max(score) AS score FROM c GROUP BY site_id),
r AS (SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS rn, count(*) OVER (PARTITION BY site_id) AS n,
        sum((ts >= TIMESTAMP '2024-07-01')::INT) OVER (PARTITION BY site_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rt,
        sum((ts >= TIMESTAMP '2024-07-01')::INT) OVER (PARTITION BY site_id) AS nt FROM k),
fb AS (SELECT site_id, ts::DATE AS fday FROM r WHERE CASE WHEN nt > 0 THEN ts >= TIMESTAMP '2024-07-01' AND rt = nt // 2 + 1
                                                         ELSE rn = n - least(5760, n) + 1 + least(5760, n) // 2 END)
SELECT fb.site_id, coalesce(best.day, fb.fday) AS day, best.score FROM fb LEFT JOIN best USING (site_id)
