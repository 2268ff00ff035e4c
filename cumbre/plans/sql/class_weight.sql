-- Positive-class weight per site and horizon from summit training labels.
WITH l AS (SELECT * FROM ({solar_ramp_labels}) WHERE is_target AND ts < TIMESTAMP '2023-01-01' AND label IS NOT NULL),
c AS (SELECT site_id, horizon, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM l GROUP BY ALL)
SELECT site_id, horizon, n_pos, n_neg, n_neg / greatest(n_pos, 1) AS weight,
  CASE WHEN n_pos = 0 OR n_neg = 0 THEN 1.0 ELSE least(n_neg / n_pos, 20.0) END AS weight_capped
FROM c
