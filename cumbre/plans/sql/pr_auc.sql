-- Trapezoid area under the PR curve from (recall 0, precision 1).
SELECT model, target, split,
  CASE WHEN max(npos) > 0 THEN sum((recall - r0) * (precision + p0) / 2) ELSE 0.0 END AS pr_auc
FROM ({pr_points}) GROUP BY ALL
