-- Precision-recall points per group and distinct score, with the previous point.
WITH s AS ({usable_scores}), t AS (
  SELECT DISTINCT model, target, split, prob AS threshold FROM s
), pts AS (
  SELECT t.model, t.target, t.split, t.threshold,
    (SELECT count(*) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.label = 1 AND s.prob >= t.threshold) AS tp,
    (SELECT count(*) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.label = 0 AND s.prob >= t.threshold) AS fp,
    (SELECT count(*) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.label = 1) AS npos,
    (SELECT count(*) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.label = 0) AS nneg,
    (SELECT count(*) FILTER (WHERE label = 1) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.prob = t.threshold) AS pos_here,
    (SELECT count(*) FILTER (WHERE label = 0) FROM s WHERE s.model = t.model AND s.target = t.target AND s.split = t.split AND s.prob = t.threshold) AS neg_here
  FROM t
)
SELECT *, tp / (tp + fp) AS precision, CASE WHEN npos > 0 THEN tp / npos END AS recall,
  coalesce(lag(CASE WHEN npos > 0 THEN tp / npos END) OVER w, 0.0) AS r0,
  coalesce(lag(tp / (tp + fp)) OVER w, 1.0) AS p0
FROM pts WINDOW w AS (PARTITION BY model, target, split ORDER BY threshold DESC)
