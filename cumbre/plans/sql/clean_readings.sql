-- One reading per station and step: the line with the latest received_at, then
-- the highest record, wins; measures are the trimmed text as double with
-- NaN, empty text, error text and -7999 as NULL; soil headers follow the
-- station's header layout.
WITH parsed AS (
{parsed_lines}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts
           ORDER BY {winner_order}) AS rk
  FROM parsed WHERE time_status = 'ok'
), w AS (
  SELECT r.*, s.header_layout FROM ranked r LEFT JOIN stations s USING (station_id) WHERE rk = 1
), num AS (
  SELECT *, 1 AS _ FROM w
)
SELECT site_id, station_id, ts,
  {m:Rain_mm_Tot} AS rain_mm, {m:AirTC_Avg} AS temp_c, {m:RH_Avg} AS rh_avg, {m:RH_Max} AS rh_max,
  {m:RH_Min} AS rh_min, {m:SlrkW_Avg} AS solar_kw, {m:NR_Wm2_Avg} AS net_rad_wm2,
  {m:WS_ms_Avg} AS wind_speed_ms, {m:WindDir} AS wind_dir,
  CASE WHEN header_layout = 'B' THEN {m:VW_Avg} ELSE {m:VW} END AS soil_moisture_1,
  CASE WHEN header_layout = 'B' THEN {m:VW_2_Avg} ELSE {m:VW_2} END AS soil_moisture_2,
  CASE WHEN header_layout = 'B' THEN {m:VW_3_Avg} ELSE {m:VW_3} END AS soil_moisture_3,
  {m:LWmV_Avg} AS leaf_wetness, {m:LWMWet_Tot} AS leaf_wet_minutes
FROM num
