-- Dispatch index and traffic-light state per site step.
SELECT site_id, ts, wind_power_kw, rdi, color,
  CASE color WHEN 'green' THEN 'SURPLUS' WHEN 'yellow' THEN 'WATCH' ELSE 'DEFICIT' END AS state,
  CASE color WHEN 'green' THEN 'off' WHEN 'yellow' THEN 'standby' ELSE 'on' END AS diesel
FROM ({dispatch_rows})
