-- Fifty-bin densities of temperature, positive rain and wind speed per station.
WITH r AS ({clean_readings}), v AS (
  SELECT station_id, 'temp_c' AS measure, temp_c AS value FROM r WHERE temp_c IS NOT NULL
  UNION ALL SELECT station_id, 'rain_mm', rain_mm FROM r WHERE rain_mm > 0
  UNION ALL SELECT station_id, 'wind_speed_ms', wind_speed_ms FROM r WHERE wind_speed_ms IS NOT NULL
), b AS (
  SELECT station_id, measure, count(*) AS nn,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY ALL
), c AS (
  SELECT v.station_id, v.measure, greatest(1, least(50, (floor((v.value - b.lo) / ((b.hi - b.lo) / 50)) + 1) + (v.value >= b.lo + (floor((v.value - b.lo) / ((b.hi - b.lo) / 50)) + 1) * ((b.hi - b.lo) / 50))::INT
      - (v.value < b.lo + ((floor((v.value - b.lo) / ((b.hi - b.lo) / 50)) + 1) - 1) * ((b.hi - b.lo) / 50))::INT))::INT AS bin, count(*) AS cnt
  FROM v JOIN b USING (station_id, measure) GROUP BY ALL
)
SELECT b.station_id, b.measure, k.bin::INT AS bin, b.lo + (k.bin - 1) * ((b.hi - b.lo) / 50) AS bin_lo,
  b.lo + k.bin * ((b.hi - b.lo) / 50) AS bin_hi, coalesce(c.cnt, 0) AS count,
  coalesce(c.cnt, 0) / (b.nn * ((b.hi - b.lo) / 50)) AS density
FROM b CROSS JOIN range(1, 51) k(bin) LEFT JOIN c ON c.station_id = b.station_id AND c.measure = b.measure AND c.bin = k.bin
