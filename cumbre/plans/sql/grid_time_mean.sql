-- Mean rain per cell in mm/day over its unmasked days (NaN if any value is NaN).
SELECT y, x,
  CASE WHEN bool_or(isnan(rain_rate)) THEN 'NaN'::DOUBLE ELSE 86400 * avg(rain_rate) END AS mean_mm_day,
  count(rain_rate) AS n_days
FROM rain_grid GROUP BY y, x HAVING count(rain_rate) > 0
