-- Heavy accumulation per station step against the site's summit threshold.
SELECT f.site_id, f.station_id, f.ts, f.horizon, CASE WHEN f.future_sum IS NOT NULL THEN coalesce((f.future_sum >= t.threshold)::INT, 0) END AS label
FROM ({future_sums}) f LEFT JOIN ({accumulation_thresholds}) t USING (site_id, horizon)
