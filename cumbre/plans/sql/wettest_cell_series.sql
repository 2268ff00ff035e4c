-- Daily series of the cell with the highest mean rain (NaN means as 0; ties to smallest y, x).
WITH m AS ({grid_time_mean}), best AS (
  SELECT y, x FROM m ORDER BY CASE WHEN isnan(mean_mm_day) THEN 0 ELSE mean_mm_day END DESC, y, x LIMIT 1
)
SELECT g.y, g.x, g.day, 86400 * g.rain_rate AS rain_mm_day FROM rain_grid g JOIN best USING (y, x)
