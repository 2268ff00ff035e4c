-- Imputed readings with each station's transect position and elevation.
SELECT i.*, s.position, s.elevation_m FROM ({impute_readings}) i JOIN stations s USING (station_id)
