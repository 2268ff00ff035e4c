-- Per site, the entry with the highest radiation (ties earliest, then smallest id).
SELECT site_id, entry_id, ts, radiation, temp_c, humidity_pct, cloud_pct, cloud_pct > 50 AS cloudy,
  least(100, floor(100 * rdi + 0.5))::INT AS renewable_share
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY radiation DESC, ts, entry_id) AS k FROM ({feed_flatten}))
WHERE k = 1
