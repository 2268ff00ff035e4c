-- Percent error of the first one-hour prediction against the latest observation above 10.
WITH fl AS (SELECT fl.*, r.predicciones['prediccion_1'] AS p1 FROM ({feed_flatten}) fl JOIN radiation_feed r USING (entry_id)),
p AS (SELECT site_id, arg_min(p1, (ts, entry_id)) FILTER (WHERE p1 IS NOT NULL) AS p FROM fl GROUP BY site_id),
a AS (SELECT site_id, arg_max(radiation, (ts, entry_id)) FILTER (WHERE radiation > 10) AS a,
             count(*) FILTER (WHERE radiation > 10) AS n FROM fl GROUP BY site_id),
e AS (
  SELECT site_id, CASE WHEN n >= 2 AND p IS NOT NULL AND p <> 0 THEN abs(floor(100 * (p - a) / greatest(a, 1.0) + 0.5))::BIGINT END AS error_pct
  FROM a JOIN p USING (site_id)
)
SELECT site_id, error_pct, coalesce(error_pct > 20, false) AS flagged FROM e
