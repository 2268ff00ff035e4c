-- Coast and mid kt minus summit kt per site step.
SELECT site_id, ts, max(kt) FILTER (WHERE position = 1) - max(kt) FILTER (WHERE position = 4) AS kt_gradient_coast,
  max(kt) FILTER (WHERE position = 2) - max(kt) FILTER (WHERE position = 4) AS kt_gradient_mid
FROM ({kt_rows}) GROUP BY site_id, ts
