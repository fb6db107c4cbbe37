-- space of a site's other car parks whenever one was full
WITH o AS (
  SELECT site, car_park, retrieved_at, min(vacant) AS space FROM parking_history
  WHERE car_park IN ('A','B','C','E','F') AND vacant IS NOT NULL GROUP BY ALL
)
SELECT f.site, f.car_park AS full_car_park, o.car_park AS other_car_park, count(*) AS times_full,
       count_if(o.space > 0) AS times_free, avg(o.space) AS avg_vacant
FROM o AS f JOIN o ON f.site = o.site AND f.retrieved_at = o.retrieved_at AND f.car_park <> o.car_park
WHERE f.space <= 0 GROUP BY ALL
