-- Rain over the next 12, 24 and 48 rows per station step, with the station's position.
-- The totals are added left to right, row t+1 first.
WITH l AS (
  SELECT site_id, station_id, ts, position,
    CASE WHEN lead(ts, 12) OVER w IS NOT NULL THEN lead(rain_mm, 1) OVER w + lead(rain_mm, 2) OVER w + lead(rain_mm, 3) OVER w + lead(rain_mm, 4) OVER w + lead(rain_mm, 5) OVER w + lead(rain_mm, 6) OVER w + lead(rain_mm, 7) OVER w + lead(rain_mm, 8) OVER w + lead(rain_mm, 9) OVER w + lead(rain_mm, 10) OVER w + lead(rain_mm, 11) OVER w + lead(rain_mm, 12) OVER w END AS h3,
    CASE WHEN lead(ts, 24) OVER w IS NOT NULL THEN lead(rain_mm, 1) OVER w + lead(rain_mm, 2) OVER w + lead(rain_mm, 3) OVER w + lead(rain_mm, 4) OVER w + lead(rain_mm, 5) OVER w + lead(rain_mm, 6) OVER w + lead(rain_mm, 7) OVER w + lead(rain_mm, 8) OVER w + lead(rain_mm, 9) OVER w + lead(rain_mm, 10) OVER w + lead(rain_mm, 11) OVER w + lead(rain_mm, 12) OVER w + lead(rain_mm, 13) OVER w + lead(rain_mm, 14) OVER w + lead(rain_mm, 15) OVER w + lead(rain_mm, 16) OVER w + lead(rain_mm, 17) OVER w + lead(rain_mm, 18) OVER w + lead(rain_mm, 19) OVER w + lead(rain_mm, 20) OVER w + lead(rain_mm, 21) OVER w + lead(rain_mm, 22) OVER w + lead(rain_mm, 23) OVER w + lead(rain_mm, 24) OVER w END AS h6,
    CASE WHEN lead(ts, 48) OVER w IS NOT NULL THEN lead(rain_mm, 1) OVER w + lead(rain_mm, 2) OVER w + lead(rain_mm, 3) OVER w + lead(rain_mm, 4) OVER w + lead(rain_mm, 5) OVER w + lead(rain_mm, 6) OVER w + lead(rain_mm, 7) OVER w + lead(rain_mm, 8) OVER w + lead(rain_mm, 9) OVER w + lead(rain_mm, 10) OVER w + lead(rain_mm, 11) OVER w + lead(rain_mm, 12) OVER w + lead(rain_mm, 13) OVER w + lead(rain_mm, 14) OVER w + lead(rain_mm, 15) OVER w + lead(rain_mm, 16) OVER w + lead(rain_mm, 17) OVER w + lead(rain_mm, 18) OVER w + lead(rain_mm, 19) OVER w + lead(rain_mm, 20) OVER w + lead(rain_mm, 21) OVER w + lead(rain_mm, 22) OVER w + lead(rain_mm, 23) OVER w + lead(rain_mm, 24) OVER w + lead(rain_mm, 25) OVER w + lead(rain_mm, 26) OVER w + lead(rain_mm, 27) OVER w + lead(rain_mm, 28) OVER w + lead(rain_mm, 29) OVER w + lead(rain_mm, 30) OVER w + lead(rain_mm, 31) OVER w + lead(rain_mm, 32) OVER w + lead(rain_mm, 33) OVER w + lead(rain_mm, 34) OVER w + lead(rain_mm, 35) OVER w + lead(rain_mm, 36) OVER w + lead(rain_mm, 37) OVER w + lead(rain_mm, 38) OVER w + lead(rain_mm, 39) OVER w + lead(rain_mm, 40) OVER w + lead(rain_mm, 41) OVER w + lead(rain_mm, 42) OVER w + lead(rain_mm, 43) OVER w + lead(rain_mm, 44) OVER w + lead(rain_mm, 45) OVER w + lead(rain_mm, 46) OVER w + lead(rain_mm, 47) OVER w + lead(rain_mm, 48) OVER w END AS h12
  FROM ({imputed_positions}) WINDOW w AS (PARTITION BY station_id ORDER BY ts)
)
SELECT site_id, station_id, ts, position, '3h' AS horizon, h3 AS future_sum FROM l UNION ALL
SELECT site_id, station_id, ts, position, '6h', h6 FROM l UNION ALL
SELECT site_id, station_id, ts, position, '12h', h12 FROM l
