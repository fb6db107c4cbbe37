-- mean occupied per site and car park over every row, busiest first
SELECT site, car_park, avg(occupied) AS avg_occupied
FROM parking_history
GROUP BY site, car_park
ORDER BY avg_occupied DESC NULLS LAST, site, car_park
