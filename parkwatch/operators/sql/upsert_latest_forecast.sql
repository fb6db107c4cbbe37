-- current forecast after merging the ingested forecasts into the stored current forecast
WITH {{traffic_runs}}, allrows AS (
  SELECT site, datestamp, hour, retrieved_at, occupancy, alert_level FROM traffic_history
  WHERE datestamp IS NOT NULL
  UNION ALL
  SELECT site, datestamp, hour, retrieved_at, occupancy, alert_level FROM trow
  WHERE datestamp IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
    ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM allrows
)
SELECT site, datestamp, hour, retrieved_at, occupancy, alert_level FROM r WHERE rn = 1
