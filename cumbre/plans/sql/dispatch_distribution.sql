-- Percent of steps green and yellow (1 dp) per site, red as the remainder.
WITH c AS (SELECT site_id, round(100.0 * count(*) FILTER (WHERE color = 'green') / count(*), 1) AS green_pct,
                  round(100.0 * count(*) FILTER (WHERE color = 'yellow') / count(*), 1) AS yellow_pct FROM ({dispatch_rows}) GROUP BY site_id)
SELECT site_id, green_pct, yellow_pct, 100 - green_pct - yellow_pct AS red_pct FROM c
