-- Rain total over the next 3, 6 and 12 hours.
SELECT site_id, station_id, ts, horizon, future_sum FROM ({future_sums})
