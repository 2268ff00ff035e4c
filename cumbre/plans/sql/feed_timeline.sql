-- Observed then forecast rows per site as one numbered series.
SELECT site_id, seq, entry_id, ts, radiation, solar_kw, rdi, color, ramp_prob, kt, cloud_pct, is_forecast
FROM ({feed_timeline_rows})
