-- two-hour trailing mean (t - 2h, t] at every distinct observation time; duplicates once
WITH d AS (SELECT DISTINCT * FROM parking_history),
t AS (SELECT DISTINCT site, car_park, retrieved_at FROM d)
SELECT t.site, t.car_park, t.retrieved_at,
       avg(d.occupied) AS rolling_avg, count(d.occupied) AS window_rows
FROM t JOIN d ON d.site = t.site AND d.car_park = t.car_park
 AND d.retrieved_at > t.retrieved_at - INTERVAL 2 HOUR AND d.retrieved_at <= t.retrieved_at
GROUP BY t.site, t.car_park, t.retrieved_at
