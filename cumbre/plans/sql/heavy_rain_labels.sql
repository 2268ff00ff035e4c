-- Whether any single step of the next h rows exceeds the site's threshold.
WITH t AS ({heavy_rain_threshold}), k AS (
  SELECT i.site_id, i.station_id, i.ts, t.threshold AS thr, coalesce(i.rain_mm > t.threshold, false)::INT AS ev
  FROM ({imputed_positions}) i LEFT JOIN t USING (site_id)
), l AS (
  SELECT site_id, station_id, ts, thr,
    CASE WHEN lead(ts, 4) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) END AS h1,
    CASE WHEN lead(ts, 12) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) END AS h3,
    CASE WHEN lead(ts, 24) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) END AS h6,
    CASE WHEN lead(ts, 48) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 48 FOLLOWING) END AS h12
  FROM k WINDOW w AS (PARTITION BY station_id ORDER BY ts)
)
SELECT site_id, station_id, ts, horizon, CASE WHEN thr IS NOT NULL THEN label END::INT AS label FROM (
  SELECT site_id, station_id, ts, thr, '1h' AS horizon, h1 AS label FROM l UNION ALL
  SELECT site_id, station_id, ts, thr, '3h', h3 FROM l UNION ALL
  SELECT site_id, station_id, ts, thr, '6h', h6 FROM l UNION ALL
  SELECT site_id, station_id, ts, thr, '12h', h12 FROM l)
