-- Dimensions, time range and masked / NaN counts of the rain raster.
SELECT count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day,
  count(DISTINCT y) AS n_y, count(DISTINCT x) AS n_x, count(DISTINCT (y, x)) AS n_cells, count(*) AS n_rows,
  count(*) FILTER (WHERE rain_rate IS NULL) AS n_masked,
  count(*) FILTER (WHERE rain_rate IS NOT NULL AND isnan(rain_rate)) AS n_nan,
  max(rain_rate) FILTER (WHERE rain_rate IS NOT NULL AND NOT isnan(rain_rate) AND NOT isinf(rain_rate)) AS max_rate
FROM rain_grid
