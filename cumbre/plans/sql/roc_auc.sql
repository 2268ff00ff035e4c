-- Probability that a positive outscores a negative, ties one half.
WITH s AS ({usable_scores}), g AS (
  SELECT model, target, split, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s GROUP BY ALL
), pairs AS (
  SELECT a.model, a.target, a.split,
    sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS wins
  FROM s a JOIN s b ON a.model = b.model AND a.target = b.target AND a.split = b.split AND a.label = 1 AND b.label = 0
  GROUP BY ALL
)
SELECT g.model, g.target, g.split,
  CASE WHEN g.p = 0 THEN 0.0 WHEN g.n = 0 THEN NULL ELSE pairs.wins / (g.p * g.n) END AS roc_auc
FROM g LEFT JOIN pairs USING (model, target, split)
