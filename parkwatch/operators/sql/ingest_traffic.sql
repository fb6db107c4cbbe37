-- forecast rows of every accepted traffic body
WITH {{traffic_runs}}
SELECT run_id, site, retrieved_at, datestamp, hour, occupancy, alert_level FROM trow
