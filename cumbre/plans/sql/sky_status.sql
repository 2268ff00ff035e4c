-- clear / partly_cloudy / cloudy from kt.
SELECT station_id, ts, CASE WHEN kt > 0.7 THEN 'clear' WHEN kt > 0.4 THEN 'partly_cloudy' ELSE 'cloudy' END AS status FROM ({kt_rows})
