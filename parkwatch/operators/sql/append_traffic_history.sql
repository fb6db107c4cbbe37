-- the stored forecast history plus the forecast rows ingested from the captures
WITH {{traffic_runs}}
SELECT * FROM traffic_history
UNION ALL
SELECT site, retrieved_at, datestamp, hour, occupancy, alert_level FROM trow
