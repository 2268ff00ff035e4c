-- Positives and rates per label kind, horizon, station and split, plus split 'all'.
WITH l AS (
  SELECT 'solar_ramp' AS kind, station_id, ts, horizon, label FROM ({solar_ramp_labels})
  UNION ALL SELECT 'heavy_rain', station_id, ts, horizon, label FROM ({heavy_rain_labels})
  UNION ALL SELECT 'accumulation', station_id, ts, horizon, label FROM ({accumulation_labels})
), s AS (SELECT *, CASE WHEN ts < TIMESTAMP '2023-01-01' THEN 'train' WHEN ts < TIMESTAMP '2024-07-01' THEN 'val' ELSE 'test' END AS split FROM l),
b AS (SELECT kind, horizon, station_id, split, label FROM s UNION ALL SELECT kind, horizon, station_id, 'all', label FROM s)
SELECT kind, horizon, station_id, split, count(label) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
  CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END AS rate
FROM b GROUP BY ALL
