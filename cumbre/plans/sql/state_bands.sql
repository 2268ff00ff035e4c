-- Runs of equal colour per site; each ends where the next starts, the last at the site's last row.
WITH d AS (SELECT site_id, ts, color FROM ({dispatch_rows})),
c AS (SELECT *, CASE WHEN color IS NOT DISTINCT FROM lag(color) OVER (PARTITION BY site_id ORDER BY ts) THEN 0 ELSE 1 END AS chg,
             count(*) OVER (PARTITION BY site_id) AS n, max(ts) OVER (PARTITION BY site_id) AS last_ts FROM d),
b AS (SELECT *, sum(chg) OVER (PARTITION BY site_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS band FROM c WHERE n >= 2),
g AS (SELECT site_id, band, min(ts) AS start_ts, any_value(color) AS color, count(*) AS n_rows, any_value(last_ts) AS last_ts FROM b GROUP BY ALL)
SELECT site_id, start_ts, coalesce(lead(start_ts) OVER (PARTITION BY site_id ORDER BY start_ts), last_ts) AS end_ts, color, n_rows FROM g
