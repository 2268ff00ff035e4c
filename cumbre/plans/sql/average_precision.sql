-- Step-wise average precision.
SELECT model, target, split,
  CASE WHEN max(npos) > 0 THEN sum((recall - r0) * precision) ELSE 0.0 END AS average_precision
FROM ({pr_points}) GROUP BY ALL
