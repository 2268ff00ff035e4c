-- Wind vector components.
SELECT station_id, ts, wind_speed_ms * cos(radians(wind_dir)) AS wind_x, wind_speed_ms * sin(radians(wind_dir)) AS wind_y FROM ({impute_readings})
