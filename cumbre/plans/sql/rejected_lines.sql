-- Lines that cannot become a reading: unparseable or off-grid times, and every
-- line of a station and step other than one copy of the winning line.
WITH parsed AS (
{parsed_lines}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts
           ORDER BY {winner_order}) AS rk
  FROM parsed WHERE time_status = 'ok'
)
SELECT station_id, record, "TIMESTAMP", received_at, time_status AS reason FROM parsed WHERE time_status <> 'ok'
UNION ALL
SELECT station_id, record, "TIMESTAMP", received_at, 'superseded' AS reason FROM ranked WHERE rk > 1
