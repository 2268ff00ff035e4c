-- One typed row per feed entry with a parseable time: current radiation from the
-- latest history point, solar kW, dispatch index and colour, ramp probability.
WITH f AS (
  SELECT *, try_strptime(regexp_replace(trim(fecha), 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts
  FROM radiation_feed
), h AS (
  SELECT entry_id, unnest(historico) AS p, generate_subscripts(historico, 1) AS i FROM radiation_feed
), hr AS (
  SELECT entry_id, coalesce(p.radiacion, 0.0) AS r,
    row_number() OVER (PARTITION BY entry_id ORDER BY p."timestamp" DESC NULLS LAST, i DESC) AS k FROM h
), last3 AS (
  SELECT entry_id, max(r) FILTER (WHERE k = 1) AS c, max(r) FILTER (WHERE k = 3) AS a, count(*) AS n
  FROM hr GROUP BY entry_id
), v AS (
  SELECT f.*, coalesce(l.c, 0.0) AS raw, coalesce(l.n, 0) AS n, l.a, l.c FROM f LEFT JOIN last3 l USING (entry_id)
  WHERE f.ts IS NOT NULL
)
SELECT entry_id, site_id, ts::TIMESTAMP AS ts, round(raw, 1) AS radiation, round(raw * 0.0008, 3) AS solar_kw,
  round(least(raw * 0.0008 * 1000 / 800, 2.0), 2) AS rdi,
  CASE WHEN least(raw * 0.0008 * 1000 / 800, 2.0) > 1.0 THEN 'green'
       WHEN least(raw * 0.0008 * 1000 / 800, 2.0) > 0.6 THEN 'yellow' ELSE 'red' END AS color,
  CASE WHEN n >= 3 AND a > 10 THEN round(least(greatest((a - c) / greatest(a, 1.0), 0.0), 1.0), 3) ELSE 0.0 END AS ramp_prob,
  CASE WHEN variables_predictoras.indice_claridad IS NULL OR isnan(variables_predictoras.indice_claridad) THEN 0.0
       ELSE variables_predictoras.indice_claridad END AS kt,
  variables_predictoras.temperatura_actual AS temp_c, variables_predictoras.humedad AS humidity_pct,
  variables_predictoras.nubosidad AS cloud_pct, variables_predictoras.presion_atmosferica AS pressure_hpa
FROM v
