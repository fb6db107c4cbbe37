-- every observation beside the forecast, the last rate and the usual rate known 24 hours earlier
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY site, car_park, retrieved_at ORDER BY occupied DESC, vacant DESC) AS rn
  FROM parking_history WHERE car_park IN ('A','B','C','E','F') AND occupied + vacant > 0
), o AS (SELECT site, car_park, retrieved_at, occupied / (occupied + vacant) AS rate, retrieved_at - INTERVAL 24 HOUR AS cutoff
         FROM c WHERE rn = 1),
k AS (
  SELECT o.site, o.car_park, o.retrieved_at, arg_max(p.rate, p.retrieved_at) AS last_rate,
         avg(p.rate) FILTER (dayofweek(p.retrieved_at) = dayofweek(o.retrieved_at) AND hour(p.retrieved_at) = hour(o.retrieved_at)) AS usual_rate
  FROM o JOIN o p ON p.site = o.site AND p.car_park = o.car_park AND p.retrieved_at <= o.cutoff GROUP BY ALL
), f AS (
  SELECT o.site, o.car_park, o.retrieved_at, arg_max(t.occupancy, (t.retrieved_at, t.occupancy)) AS forecast
  FROM o JOIN traffic_history t ON t.site = o.site AND t.datestamp = CAST(o.retrieved_at AS DATE)
   AND t.hour = hour(o.retrieved_at) AND t.retrieved_at <= o.cutoff GROUP BY ALL
)
SELECT site, car_park, retrieved_at, rate, forecast, last_rate, usual_rate
FROM o LEFT JOIN k USING (site, car_park, retrieved_at) LEFT JOIN f USING (site, car_park, retrieved_at)
