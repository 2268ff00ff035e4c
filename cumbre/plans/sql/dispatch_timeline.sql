-- Per site, summit rows of the chosen day from 06:00 to 18:00 (or of the next day with fewer than 10), display-rounded
-- (values on a rounding tie may differ in the last place between engines).
WITH k AS (
  SELECT *, CASE WHEN wind_speed_ms < 3 THEN 0.0 WHEN wind_speed_ms > 12 THEN 2400.0 ELSE 2400 * ((wind_speed_ms - 3) / 9) ^ 3 END AS wp
  FROM ({kt_rows}) WHERE position = 4 AND hour(ts) * 60 + minute(ts) BETWEEN 360 AND 1080
), r AS (SELECT *, least(greatest((solar_kw * 1000 + wp) / 800, 0.0), 2.0) AS rdi FROM k),
e AS (SELECT site_id, day FROM ({eventful_days})),
n AS (SELECT e.site_id, e.day, count(r.ts) AS n0 FROM e LEFT JOIN r ON r.site_id = e.site_id AND r.ts::DATE = e.day GROUP BY ALL),
pick AS (SELECT site_id, CASE WHEN n0 >= 10 THEN day ELSE day + 1 END AS day FROM n)
SELECT r.site_id, r.ts, round(solar_kw, 3) AS solar_kw, round(clearsky, 3) AS clearsky, round(wind_speed_ms, 1) AS wind_ms, rain_mm,
  round(rdi, 2) AS rdi, round(kt, 2) AS kt,
  round(CASE WHEN ramp_15m IS NULL THEN NULL WHEN -2 * ramp_15m < 0 THEN 0.0 WHEN -2 * ramp_15m > 1 THEN 1.0 ELSE -2 * ramp_15m END, 3) AS ramp_prob,
  round(least(rain_mm / 2, 1.0), 3) AS rain_prob,
  CASE WHEN rdi > 1.0 THEN 'green' WHEN rdi > 0.6 THEN 'yellow' ELSE 'red' END AS color
FROM r JOIN pick ON pick.site_id = r.site_id AND r.ts::DATE = pick.day
