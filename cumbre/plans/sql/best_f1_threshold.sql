-- Threshold with the highest F1 (ties to the lowest threshold), groups with positives.
SELECT model, target, split, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1
FROM (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM ({pr_points}) WHERE npos > 0)
GROUP BY ALL
