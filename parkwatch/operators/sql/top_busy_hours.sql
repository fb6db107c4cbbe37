-- ten busiest hours of each site's current forecast
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY occupancy DESC, datestamp, hour) AS k
      FROM l WHERE rn = 1 AND hour BETWEEN 0 AND 23)
SELECT site, CAST(k AS INTEGER) AS rank, datestamp, hour, occupancy, alert_level FROM r WHERE k <= 10
