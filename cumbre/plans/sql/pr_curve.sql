-- Precision and recall at every distinct score.
SELECT model, target, split, threshold, tp, fp, precision, recall FROM ({pr_points})
