-- Temperature z-score against the smoothed climatology, with an extreme flag.
SELECT i.station_id, i.ts,
  CASE WHEN c.clim_std IS NULL OR c.clim_std = 0 OR c.clim_mean IS NULL THEN 0.0 ELSE (i.temp_c - c.clim_mean) / c.clim_std END AS z,
  coalesce((abs(i.temp_c - c.clim_mean) > 2 * c.clim_std)::INT, 0) AS extreme
FROM ({impute_readings}) i LEFT JOIN ({smoothed_climatology}) c ON c.station_id = i.station_id AND c.doy = dayofyear(i.ts)
