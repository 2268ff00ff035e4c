-- Per site, the first entry with 0 < kt < 0.3.
SELECT site_id, entry_id, ts, kt FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts, entry_id) AS k FROM ({feed_flatten}) WHERE kt > 0 AND kt < 0.3
) WHERE k = 1
