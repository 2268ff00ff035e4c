-- Ten quantile bins: bin = number of inner decile edges strictly below the score.
WITH s AS ({usable_scores}), e AS (
  SELECT model, target, split,
    quantile_cont(prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM s GROUP BY ALL
), b AS (
  SELECT s.*, len(list_filter(e.edges, lambda x: x < s.prob))::INT AS bin FROM s JOIN e USING (model, target, split)
)
SELECT model, target, split, bin, count(*) AS n, avg(prob) AS mean_prob, avg(label::DOUBLE) AS observed_rate
FROM b GROUP BY ALL
