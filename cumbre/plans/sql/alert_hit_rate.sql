-- Per site, rule and horizon: how often the summit's ramp label is 1 at an alert, and how often anyway.
WITH l AS (SELECT site_id, ts, horizon, label FROM ({solar_ramp_labels}) WHERE is_target AND label IS NOT NULL),
b AS (SELECT site_id, horizon, avg(label) AS base_rate, sum(label) AS n_events FROM l GROUP BY ALL),
h AS (
  SELECT site_id, rule, horizon, event, confidence, count(*) AS n_alerts, count(*) FILTER (WHERE label = 1) AS n_hits
  FROM ({rule_alerts}) JOIN l USING (site_id, ts) GROUP BY ALL
)
SELECT site_id, rule, horizon, event, confidence, n_alerts, n_hits, n_hits / n_alerts AS hit_rate, base_rate,
  CASE WHEN base_rate > 0 THEN n_hits / n_alerts / base_rate END AS lift,
  CASE WHEN n_events > 0 THEN n_hits / n_events END AS caught_share
FROM h JOIN b USING (site_id, horizon)
