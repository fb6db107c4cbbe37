-- versions of each forecast hour, alert changes between consecutive versions, range
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
v AS (
  SELECT site, datestamp, hour, retrieved_at,
         arg_max(occupancy, (occupancy, coalesce(alert_level, ''), alert_level IS NOT NULL)) AS occupancy,
         arg_max_null(alert_level, (occupancy, alert_level IS NOT NULL, alert_level)) AS alert_level
  FROM d GROUP BY ALL
), c AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0
                 WHEN lag(alert_level) OVER w IS NOT DISTINCT FROM alert_level THEN 0 ELSE 1 END AS changed
  FROM v WINDOW w AS (PARTITION BY site, datestamp, hour ORDER BY retrieved_at)
)
SELECT site, datestamp, hour, count(*) AS versions, CAST(sum(changed) AS BIGINT) AS alert_changes,
       arg_min_null(alert_level, retrieved_at) AS first_alert, arg_max_null(alert_level, retrieved_at) AS last_alert,
       min(occupancy) AS min_occupancy, max(occupancy) AS max_occupancy
FROM c GROUP BY ALL
