-- busiest hour of each site and day in the current forecast (ties: lowest hour)
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d),
c AS (SELECT * FROM l WHERE rn = 1 AND hour BETWEEN 0 AND 23),
r AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp ORDER BY occupancy DESC, hour) AS k FROM c)
SELECT site, datestamp, hour, occupancy, alert_level FROM r WHERE k = 1
