-- Cleaned station metadata with role and the count and total distance of its pairs.
WITH ends AS (
  SELECT station_a AS station_id, distance_km FROM station_pairs
  UNION ALL SELECT station_b, distance_km FROM station_pairs
), per AS (
  SELECT station_id, count(*) AS n_pairs, sum(distance_km) AS d FROM ends GROUP BY station_id
), words AS (
  SELECT station_id, list_transform(string_split(regexp_replace(trim(name), '\s+', ' ', 'g'), ' '),
         lambda w: upper(w[1]) || lower(w[2:])) AS ws FROM stations
)
SELECT s.station_id, s.site_id, s.network_id, array_to_string(w.ws, ' ') AS name, lower(trim(s.zone)) AS zone,
  split_part(s.station_id, '-', -1) AS role, s.elevation_m, s.lat, s.lon, s.position, s.has_net_radiation,
  coalesce(p.n_pairs, 0)::BIGINT AS n_pairs, coalesce(p.d, 0.0) AS total_distance_km
FROM stations s JOIN words w USING (station_id) LEFT JOIN per p USING (station_id)
