-- train / val / test per grid step.
SELECT station_id, ts, CASE WHEN ts < TIMESTAMP '2023-01-01' THEN 'train' WHEN ts < TIMESTAMP '2024-07-01' THEN 'val' ELSE 'test' END AS split
FROM ({regular_grid})
