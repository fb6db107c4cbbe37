-- current forecast of the forecast rows ingested from all captures
WITH {{traffic_runs}}, r AS (
  SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
    ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn
  FROM trow WHERE datestamp IS NOT NULL
)
SELECT site, datestamp, hour, retrieved_at, occupancy, alert_level FROM r WHERE rn = 1
