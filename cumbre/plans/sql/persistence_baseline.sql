-- Skill of repeating the summit ramp label observed one horizon earlier.
WITH l AS (SELECT * FROM ({solar_ramp_labels}) WHERE is_target), h AS (SELECT * FROM (VALUES ('1h', 4), ('3h', 12), ('6h', 24), ('12h', 48)) h(horizon, n)),
p AS (SELECT l.*, h.n, row_number() OVER (PARTITION BY l.station_id, l.horizon ORDER BY l.ts) AS pos FROM l JOIN h USING (horizon)),
f AS (SELECT a.site_id, a.horizon, a.label AS obs, b.label AS fc FROM p a LEFT JOIN p b ON b.station_id = a.station_id AND b.horizon = a.horizon AND b.pos = a.pos - a.n),
c AS (SELECT site_id, horizon, count(*) FILTER (WHERE fc = 1 AND obs = 1) AS tp, count(*) FILTER (WHERE fc = 1 AND obs = 0) AS fp,
        count(*) FILTER (WHERE fc = 0 AND obs = 1) AS fn, count(*) FILTER (WHERE fc = 0 AND obs = 0) AS tn FROM f GROUP BY ALL)
SELECT site_id, horizon, tp, fp, fn, tn, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS pod,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE fp / (tp + fp) END AS far, CASE WHEN tp + fn + fp = 0 THEN 0.0 ELSE tp / (tp + fn + fp) END AS csi,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
