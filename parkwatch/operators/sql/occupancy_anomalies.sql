-- rates more than three population standard deviations from their weekday-hour mean
WITH r AS (
  SELECT DISTINCT site, retrieved_at, car_park, occupied + vacant AS capacity,
         occupied / (occupied + vacant) AS rate
  FROM parking_history WHERE occupied + vacant > 0
), s AS (
  SELECT *, avg(rate) OVER w AS mean_rate, stddev_pop(rate) OVER w AS std_rate
  FROM r WINDOW w AS (PARTITION BY site, car_park, isodow(retrieved_at), hour(retrieved_at))
)
SELECT site, retrieved_at, car_park, rate, mean_rate, std_rate,
       (rate - mean_rate) / std_rate AS z
FROM s WHERE std_rate > 0 AND abs((rate - mean_rate) / std_rate) > 3
