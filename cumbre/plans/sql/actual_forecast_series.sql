-- Actual and forecast radiation series, joined at the last observation when a forecast follows it.
WITH t AS ({feed_timeline_rows}), m AS (
  SELECT site_id, max(seq) FILTER (WHERE NOT is_forecast) AS lo, max(seq) FILTER (WHERE is_forecast) AS lf FROM t GROUP BY site_id
)
SELECT t.site_id, t.seq, t.ts, CASE WHEN NOT t.is_forecast THEN t.radiation END AS actual,
  CASE WHEN t.is_forecast OR (t.seq = m.lo AND coalesce(m.lf > m.lo, false)) THEN t.radiation END AS forecast,
  coalesce(t.seq = m.lo, false) AS is_now
FROM t JOIN m USING (site_id)
