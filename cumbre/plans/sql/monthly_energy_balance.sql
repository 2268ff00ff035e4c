-- Energy per site and month from the summit's 15-minute steps; demand is 800 kW.
WITH s AS (
  SELECT *, greatest(1000 * solar_kw + wind_power_kw, 0) AS supply FROM ({dispatch_rows})
)
SELECT site_id, date_trunc('month', ts)::DATE AS month, count(*) AS n_steps, 200.0 * count(*) AS demand_kwh,
  sum(supply) / 4 AS renewable_kwh,
  coalesce(sum(supply - 800) FILTER (WHERE supply > 800), 0) / 4 AS surplus_kwh,
  coalesce(sum(800 - supply) FILTER (WHERE supply < 800), 0) / 4 AS diesel_kwh,
  count(*) FILTER (WHERE color = 'red') / 4 AS diesel_on_hours, count(*) FILTER (WHERE color = 'yellow') / 4 AS standby_hours
FROM s GROUP BY ALL
