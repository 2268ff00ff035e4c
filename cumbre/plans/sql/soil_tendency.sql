-- Soil moisture minus its value 12 rows earlier at three depths.
SELECT station_id, ts, soil_moisture_1 - lag(soil_moisture_1, 12) OVER w AS soil_tend_1,
  soil_moisture_2 - lag(soil_moisture_2, 12) OVER w AS soil_tend_2, soil_moisture_3 - lag(soil_moisture_3, 12) OVER w AS soil_tend_3
FROM ({impute_readings}) WINDOW w AS (PARTITION BY station_id ORDER BY ts)
