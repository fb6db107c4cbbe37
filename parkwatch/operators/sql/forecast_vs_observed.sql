-- current forecast ratio beside the ratio observed in the car parks in that hour
WITH p AS (SELECT DISTINCT * FROM parking_history
           WHERE car_park IN ('A','B','C','E','F') AND occupied IS NOT NULL AND vacant IS NOT NULL),
runs AS (SELECT site, retrieved_at, sum(occupied) / sum(occupied + vacant) AS ratio
         FROM p GROUP BY ALL HAVING sum(occupied + vacant) > 0),
o AS (SELECT site, CAST(retrieved_at AS DATE) AS datestamp, CAST(hour(retrieved_at) AS INTEGER) AS hour,
             avg(ratio) AS observed_ratio, count(*) AS runs FROM runs GROUP BY ALL),
d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d)
SELECT l.site, l.datestamp, l.hour, l.occupancy AS forecast_occupancy, o.observed_ratio, o.runs,
       l.occupancy - o.observed_ratio AS diff
FROM l JOIN o USING (site, datestamp, hour) WHERE rn = 1
