-- Clear-sky index per reading with its ramps and variability.
SELECT station_id, ts, clearsky, kt, ramp_15m, ramp_30m, ramp_1h, std_1h, std_3h FROM ({kt_rows})
