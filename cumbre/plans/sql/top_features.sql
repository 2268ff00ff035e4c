-- Features ranked by importance averaged over their lags, top 20 per model and target.
WITH m AS (SELECT model, target, feature, avg(importance) AS imp FROM tree_importances GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY model, target ORDER BY imp DESC, feature) AS rank FROM m)
SELECT model, target, rank::INT AS rank, feature, round(imp, 6) AS importance FROM r WHERE rank <= 20
