-- Class-weighted log loss with w = negatives / max(positives, 1).
WITH s AS ({usable_scores}), w AS (
  SELECT model, target, split, count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1) AS w
  FROM s GROUP BY ALL
)
SELECT model, target, split, any_value(w) AS w,
  avg(-(w * label * ln(least(greatest(prob, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(prob, 1e-7), 1 - 1e-7)))) AS loss
FROM s JOIN w USING (model, target, split) GROUP BY ALL
