-- Brier score and skill against the group's base rate.
WITH s AS ({usable_scores})
SELECT model, target, split, avg((prob - label) ^ 2) AS brier, avg(label::DOUBLE) AS base_rate,
  CASE WHEN avg(label::DOUBLE) * (1 - avg(label::DOUBLE)) > 0
       THEN 1 - avg((prob - label) ^ 2) / (avg(label::DOUBLE) * (1 - avg(label::DOUBLE))) END AS bss
FROM s GROUP BY ALL
