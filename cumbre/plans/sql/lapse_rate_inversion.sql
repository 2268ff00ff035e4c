-- Lapse-rate expectation from the coast, deviation, inversion flag and summit deviation for upper stations.
WITH i AS ({imputed_positions}), c AS (
  SELECT site_id, ts, temp_c AS ct, elevation_m AS cz FROM i WHERE position = 1
), d AS (
  SELECT i.site_id, i.station_id, i.ts, i.position, c.ct - 6.5 * (i.elevation_m - c.cz) / 1000.0 AS temp_expected,
    i.temp_c - (c.ct - 6.5 * (i.elevation_m - c.cz) / 1000.0) AS deviation
  FROM i LEFT JOIN c USING (site_id, ts) WHERE i.position <> 1
)
SELECT site_id, station_id, ts, temp_expected, deviation, coalesce((deviation > 1.0)::INT, 0) AS inversion,
  max(deviation) FILTER (WHERE position = 4) OVER (PARTITION BY site_id, ts) AS inversion_strength
FROM d
