-- The first day of each site's feed: series, runs of equal colour, and the grid by the state in force.
WITH t AS ({feed_timeline_rows}), s AS (SELECT site_id, min(ts) AS start FROM t GROUP BY site_id), r AS (
  SELECT t.*, lead(is_forecast) OVER w AS next_forecast, lag(color) OVER w AS before, count(*) OVER (PARTITION BY site_id) AS n,
    max(ts) OVER (PARTITION BY site_id) AS last_ts, max(CASE WHEN NOT is_forecast THEN seq END) OVER (PARTITION BY site_id) AS last_observed
  FROM t JOIN s USING (site_id) WHERE ts >= start AND ts < start + INTERVAL 24 HOUR WINDOW w AS (PARTITION BY site_id ORDER BY seq)
), runs AS (
  SELECT site_id, seq AS first_seq, ts AS band_start, lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_start
  FROM r WHERE before IS NULL OR before != color WINDOW w AS (PARTITION BY site_id ORDER BY seq)
), state AS ({current_state_asof})
SELECT r.site_id, r.seq, r.ts, r.color, CASE WHEN NOT r.is_forecast THEN r.radiation END AS actual,
  CASE WHEN r.is_forecast OR (r.seq = last_observed AND next_forecast) THEN r.radiation END AS forecast,
  CASE WHEN n > 1 THEN band_start END AS band_start, CASE WHEN n > 1 THEN coalesce(next_start, last_ts) END AS band_end,
  CASE state.color WHEN 'green' THEN 'STABLE' WHEN 'red' THEN 'DEFICIT' ELSE 'WATCH' END AS stability,
  CASE state.color WHEN 'red' THEN 'ACTIVE' ELSE 'INACTIVE' END AS backup
FROM r JOIN runs ON r.site_id = runs.site_id AND r.seq >= first_seq AND (next_seq IS NULL OR r.seq < next_seq) JOIN state ON r.site_id = state.site_id
