-- mean occupied by site > month > car park with subtotals per level
SELECT site, CAST(date_trunc('month', retrieved_at) AS DATE) AS month, car_park,
       CAST(CASE grouping(site, CAST(date_trunc('month', retrieved_at) AS DATE), car_park)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS rows, avg(occupied) AS avg_occupied
FROM parking_history
GROUP BY ROLLUP (site, CAST(date_trunc('month', retrieved_at) AS DATE), car_park)
