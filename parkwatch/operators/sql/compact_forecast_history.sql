-- forecast versions of every hour, equal neighbours joined, with their validity
WITH v AS (
  SELECT site, datestamp, hour, retrieved_at, occupancy, alert_level FROM traffic_history WHERE datestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, datestamp, hour, retrieved_at
                             ORDER BY occupancy DESC, alert_level DESC NULLS LAST) = 1
), c AS (
  SELECT *, row_number() OVER w = 1 OR lag(occupancy) OVER w <> occupancy
            OR lag(alert_level) OVER w IS DISTINCT FROM alert_level AS starts
  FROM v WINDOW w AS (PARTITION BY site, datestamp, hour ORDER BY retrieved_at)
), i AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY site, datestamp, hour ORDER BY retrieved_at) AS island FROM c
), g AS (
  SELECT site, datestamp, hour, island, min(retrieved_at) AS valid_from, any_value(occupancy) AS occupancy,
         min(alert_level) AS alert_level, count(*) AS versions
  FROM i GROUP BY ALL
)
SELECT site, datestamp, hour, valid_from,
       lead(valid_from) OVER (PARTITION BY site, datestamp, hour ORDER BY valid_from) AS valid_to,
       occupancy, alert_level, versions
FROM g
