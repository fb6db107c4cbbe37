-- mean observed ratio per site and week, and its change over hours observed in both weeks
WITH p AS (SELECT DISTINCT * FROM parking_history
           WHERE car_park IN ('A','B','C','E','F') AND occupied IS NOT NULL AND vacant IS NOT NULL),
runs AS (SELECT site, retrieved_at, sum(occupied) / sum(occupied + vacant) AS ratio
         FROM p GROUP BY ALL HAVING sum(occupied + vacant) > 0),
o AS (SELECT site, date_trunc('hour', retrieved_at) AS t, avg(ratio) AS r FROM runs GROUP BY ALL)
SELECT a.site, CAST(date_trunc('week', a.t) AS DATE) AS week_start, count(*) AS hours, avg(a.r) AS avg_ratio,
       count(b.r) AS matched_hours, avg(a.r - b.r) AS change
FROM o a LEFT JOIN o b ON a.site = b.site AND b.t = a.t - INTERVAL 7 DAY GROUP BY ALL
