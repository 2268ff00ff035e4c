-- Observed entries and forecast steps per site, numbered by time.
WITH u AS (
  SELECT entry_id, site_id, ts, radiation, solar_kw, rdi, color, ramp_prob, kt, cloud_pct, false AS is_forecast FROM ({feed_flatten})
  UNION ALL
  SELECT NULL::BIGINT, site_id, ts, radiation, solar_kw, rdi, color, ramp_prob, kt, cloud_pct, true FROM ({feed_forecast_steps})
)
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts, is_forecast, entry_id NULLS LAST) AS seq FROM u
