-- one row per distinct parking history row
SELECT DISTINCT * FROM parking_history
