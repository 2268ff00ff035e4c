-- Order of competing lines of one station and step, best first; fields after record only break ties.
received_at DESC, record DESC, "TIMESTAMP" DESC, Rain_mm_Tot DESC, AirTC_Avg DESC, RH_Avg DESC, RH_Max DESC, RH_Min DESC, SlrkW_Avg DESC, NR_Wm2_Avg DESC, WS_ms_Avg DESC, WindDir DESC, VW DESC, VW_2 DESC, VW_3 DESC, VW_Avg DESC, VW_2_Avg DESC, VW_3_Avg DESC, LWmV_Avg DESC, LWMWet_Tot DESC, site_id DESC, network_id DESC, file_name DESC, remarks DESC
