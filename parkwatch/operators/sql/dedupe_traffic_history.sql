-- one row per distinct forecast history row
SELECT DISTINCT * FROM traffic_history
