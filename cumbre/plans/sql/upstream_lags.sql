-- Lagged coastal (4 and 6 rows; ramp also 2 and 8) and mid-station (3 rows) values.
WITH k AS (
  SELECT k.*, CASE WHEN 17.27 - g <> 0 THEN temp_c - 237.7 * g / (17.27 - g) END AS dewpoint_depression FROM (
    SELECT *, 17.27 * temp_c / (237.7 + temp_c) + ln(least(greatest(rh_avg, 1.0), 100.0) / 100 + 1e-8) AS g FROM ({kt_rows})) k
), v AS (
  SELECT site_id, ts, station_id, position, v.variable, v.value FROM k,
    LATERAL (VALUES ('kt', kt), ('ramp_15m', ramp_15m), ('dewpoint_depression', dewpoint_depression), ('wind_speed_ms', wind_speed_ms)) v(variable, value)
  WHERE position IN (1, 2)
), spec AS (
  SELECT * FROM (VALUES (1, 'kt', 4), (1, 'kt', 6), (1, 'ramp_15m', 4), (1, 'ramp_15m', 6), (1, 'dewpoint_depression', 4),
    (1, 'dewpoint_depression', 6), (1, 'wind_speed_ms', 4), (1, 'wind_speed_ms', 6), (2, 'kt', 3), (2, 'ramp_15m', 3),
    (2, 'dewpoint_depression', 3), (2, 'wind_speed_ms', 3), (1, 'ramp_15m', 2), (1, 'ramp_15m', 8)) s(position, variable, lag)
), p AS (SELECT *, row_number() OVER (PARTITION BY station_id, variable ORDER BY ts) AS pos FROM v)
SELECT a.site_id, a.ts, a.station_id, a.variable, s.lag::INT AS lag, b.value
FROM p a JOIN spec s ON s.position = a.position AND s.variable = a.variable
LEFT JOIN p b ON b.station_id = a.station_id AND b.variable = a.variable AND b.pos = a.pos - s.lag
