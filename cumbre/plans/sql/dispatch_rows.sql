-- Summit rows with wind power, dispatch index and colour.
WITH s AS (
  SELECT *, CASE WHEN wind_speed_ms < 3 THEN 0.0 WHEN wind_speed_ms > 12 THEN 2400.0 ELSE 2400 * ((wind_speed_ms - 3) / 9) ^ 3 END AS wind_power_kw
  FROM ({imputed_positions}) WHERE position = 4
), r AS (
  SELECT *, CASE WHEN (solar_kw * 1000 + wind_power_kw) / 800 < 0 THEN 0.0 WHEN (solar_kw * 1000 + wind_power_kw) / 800 > 2 THEN 2.0
                 ELSE (solar_kw * 1000 + wind_power_kw) / 800 END AS rdi FROM s
)
SELECT *, CASE WHEN rdi > 1.0 THEN 'green' WHEN rdi > 0.6 THEN 'yellow' ELSE 'red' END AS color FROM r
