-- per site and hour of day, the car park with the greatest mean occupied (ties: smallest code)
WITH m AS (
  SELECT site, CAST(hour(retrieved_at) AS INTEGER) AS hour, car_park, avg(occupied) AS avg_occupied
  FROM parking_history GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site, hour ORDER BY avg_occupied DESC, car_park) AS rn
  FROM m WHERE avg_occupied IS NOT NULL
)
SELECT site, hour, car_park, avg_occupied FROM r WHERE rn = 1
