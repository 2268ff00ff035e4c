-- Per site, the last row at or before the latest observed time of the whole feed, else its first row.
WITH t AS ({feed_timeline_rows}), a AS (SELECT max(ts) AS as_of FROM t WHERE NOT is_forecast),
pick AS (
  SELECT site_id, coalesce(max(seq) FILTER (WHERE ts <= (SELECT as_of FROM a)), 1) AS seq FROM t GROUP BY site_id
)
SELECT t.site_id, t.seq, t.ts, t.radiation, t.rdi, t.color, t.is_forecast FROM t JOIN pick USING (site_id, seq)
