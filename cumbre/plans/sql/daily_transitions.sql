-- Per site and day of 06:00-18:00 rows: opening colour, first change, row count.
WITH d AS (
  SELECT site_id, ts, ts::DATE AS day, color, color <> lag(color) OVER (PARTITION BY site_id, ts::DATE ORDER BY ts) AS chg
  FROM ({dispatch_rows}) WHERE hour(ts) * 60 + minute(ts) BETWEEN 360 AND 1080
)
SELECT site_id, day, arg_min(color, ts) AS opening_color, min(ts) FILTER (WHERE chg) AS transition_ts,
  arg_min(color, ts) FILTER (WHERE chg) AS transition_color, count(*) AS n_rows
FROM d GROUP BY site_id, day
