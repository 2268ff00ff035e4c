-- Contingency counts and categorical scores at threshold 0.5.
WITH s AS ({usable_scores}), c AS (
  SELECT model, target, split,
    count(*) FILTER (WHERE prob >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE prob >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE prob < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE prob < 0.5 AND label = 0) AS tn,
    count(*) AS n_samples, count(*) FILTER (WHERE label = 1) AS n_positive
  FROM s GROUP BY ALL
)
SELECT model, target, split, tp, fp, fn, tn,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS pod,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE fp / (tp + fp) END AS far,
  CASE WHEN tp + fn + fp = 0 THEN 0.0 ELSE tp / (tp + fn + fp) END AS csi,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  n_samples, n_positive
FROM c
