-- Whether a kt drop below -0.3 happens in the next 4, 12, 24, 48 rows; NULL for the last rows.
WITH k AS (SELECT site_id, station_id, ts, position, coalesce(ramp_15m < -0.3, false)::INT AS ev FROM ({kt_rows})),
l AS (
  SELECT site_id, station_id, ts, position,
    CASE WHEN lead(ts, 4) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) END AS h1,
    CASE WHEN lead(ts, 12) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) END AS h3,
    CASE WHEN lead(ts, 24) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) END AS h6,
    CASE WHEN lead(ts, 48) OVER w IS NOT NULL THEN max(ev) OVER (w ROWS BETWEEN 1 FOLLOWING AND 48 FOLLOWING) END AS h12
  FROM k WINDOW w AS (PARTITION BY station_id ORDER BY ts)
)
SELECT site_id, station_id, ts, horizon, label::INT AS label, position = 4 AS is_target FROM (
  SELECT site_id, station_id, ts, position, '1h' AS horizon, h1 AS label FROM l UNION ALL
  SELECT site_id, station_id, ts, position, '3h', h3 FROM l UNION ALL
  SELECT site_id, station_id, ts, position, '6h', h6 FROM l UNION ALL
  SELECT site_id, station_id, ts, position, '12h', h12 FROM l)
