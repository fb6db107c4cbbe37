-- forecast rows of every accepted traffic body, with day and hour positions
WITH {{traffic_runs}}
SELECT run_id, day_pos, hour_pos, retrieved_at, datestamp, hour, occupancy, alert_level FROM trow
