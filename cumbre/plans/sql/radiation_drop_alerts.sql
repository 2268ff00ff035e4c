-- Rows whose radiation is below half its value two rows earlier (above 100).
SELECT site_id, seq, ts, prev_radiation, radiation FROM (
  SELECT *, lag(radiation, 2) OVER (PARTITION BY site_id ORDER BY seq) AS prev_radiation FROM ({feed_timeline_rows})
) WHERE prev_radiation > 100 AND radiation < prev_radiation / 2
