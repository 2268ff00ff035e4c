-- The (model, target) with the highest test PR-AUC; lstm if none is above 0.
WITH p AS (SELECT * FROM ({pr_auc}) WHERE split = 'test'),
b AS (SELECT model, target, pr_auc FROM p ORDER BY pr_auc DESC, model, target LIMIT 1)
SELECT CASE WHEN b.pr_auc > 0 THEN b.model ELSE 'lstm' END AS best_model,
  CASE WHEN b.pr_auc > 0 THEN b.target END AS target, CASE WHEN b.pr_auc > 0 THEN b.pr_auc END AS pr_auc
FROM (SELECT 1) one LEFT JOIN b ON true
