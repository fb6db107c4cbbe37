-- unbroken runs of consecutive RED hours in the current forecast
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d),
r AS (SELECT site, CAST(datestamp AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS s FROM l
      WHERE rn = 1 AND hour BETWEEN 0 AND 23 AND alert_level = 'RED'),
g AS (SELECT *, epoch(s) / 3600 - row_number() OVER (PARTITION BY site ORDER BY s) AS grp FROM r)
SELECT site, min(s) AS streak_start, max(s) + INTERVAL 1 HOUR AS streak_end, count(*) AS hours
FROM g GROUP BY site, grp
