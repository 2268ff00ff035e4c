-- Rain with missing steps flagged and set to 0.
SELECT site_id, station_id, ts, coalesce(rain_mm, 0.0) AS rain_mm, (rain_mm IS NULL)::INT AS rain_missing FROM ({regular_grid})
