-- error of every forecast version against the ratio later observed
WITH p AS (SELECT DISTINCT * FROM parking_history
           WHERE car_park IN ('A','B','C','E','F') AND occupied IS NOT NULL AND vacant IS NOT NULL),
runs AS (SELECT site, retrieved_at, sum(occupied) / sum(occupied + vacant) AS ratio
         FROM p GROUP BY ALL HAVING sum(occupied + vacant) > 0),
o AS (SELECT site, CAST(retrieved_at AS DATE) AS datestamp, hour(retrieved_at) AS hour, avg(ratio) AS observed_ratio
      FROM runs GROUP BY ALL),
v AS (SELECT site, datestamp, hour, retrieved_at, max(occupancy) AS occupancy FROM traffic_history
      WHERE datestamp IS NOT NULL AND hour BETWEEN 0 AND 23 AND retrieved_at < datestamp + to_hours(hour) GROUP BY ALL)
SELECT v.site, CAST(datestamp - CAST(retrieved_at AS DATE) AS INTEGER) AS lead_days, count(*) AS pairs,
       avg(occupancy - observed_ratio) AS mean_error, avg(abs(occupancy - observed_ratio)) AS mean_abs_error
FROM v JOIN o USING (site, datestamp, hour) GROUP BY ALL
