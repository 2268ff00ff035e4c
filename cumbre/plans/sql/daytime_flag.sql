-- Daytime per site step from the summit station's envelope, else hours 6 to 18.
SELECT site_id, ts, CASE WHEN envelope IS NOT NULL THEN (envelope > 0.01)::INT ELSE (hour(ts) BETWEEN 6 AND 18)::INT END AS is_daytime
FROM ({kt_rows}) WHERE position = 4
