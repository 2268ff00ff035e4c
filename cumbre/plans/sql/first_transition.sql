-- Per site and day, the first colour change in daytime rows.
SELECT site_id, day, opening_color, transition_ts, transition_color FROM ({daily_transitions})
