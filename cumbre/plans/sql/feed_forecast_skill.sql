-- Forecasts one to six hours ahead against the later observation of the same site.
WITH f AS (
  SELECT *, try_strptime(regexp_replace(trim(fecha), 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts
  FROM radiation_feed
), e AS (
  SELECT site_id, ts, predicciones, list_sort(list_transform(historico, lambda p, i: {'t': p."timestamp", 'i': i, 'r': p.radiacion}))[-1].r AS raw
  FROM f WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY entry_id DESC NULLS LAST) = 1
), o AS (
  SELECT site_id, ts, predicciones, raw AS observed FROM e WHERE raw IS NOT NULL AND NOT isnan(raw)
), p AS (
  SELECT site_id, ts, observed, k, predicciones['prediccion_' || k] AS forecast FROM o, range(1, 7) AS r(k)
), d AS (
  SELECT p.site_id, k, p.forecast - later.observed AS error, p.observed - later.observed AS stay
  FROM p JOIN o AS later ON later.site_id = p.site_id AND later.ts = p.ts + to_hours(k)
  WHERE p.forecast IS NOT NULL AND NOT isnan(p.forecast)
)
SELECT site_id, k::INT AS lead_hours, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
  avg(abs(stay)) AS persistence_mae, CASE WHEN avg(abs(stay)) <> 0 THEN 1 - avg(abs(error)) / avg(abs(stay)) END AS skill
FROM d GROUP BY ALL
