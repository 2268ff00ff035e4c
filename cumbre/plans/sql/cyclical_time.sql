-- Sine and cosine of time of day and day of year per grid row.
SELECT station_id, ts, sin(2 * pi() * (hour(ts) + minute(ts) / 60.0) / 24) AS hour_sin,
  cos(2 * pi() * (hour(ts) + minute(ts) / 60.0) / 24) AS hour_cos,
  sin(2 * pi() * dayofyear(ts) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(ts) / 365.25) AS doy_cos
FROM ({regular_grid})
