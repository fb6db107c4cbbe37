-- profile per site, car park, ISO weekday and hour; exact duplicate rows counted once
WITH d AS (SELECT DISTINCT * FROM parking_history)
SELECT site, car_park, CAST(isodow(retrieved_at) AS INTEGER) AS weekday,
       CAST(hour(retrieved_at) AS INTEGER) AS hour, count(*) AS observations,
       avg(occupied) AS avg_occupied,
       avg(CASE WHEN occupied + vacant > 0 THEN occupied / (occupied + vacant) END) AS avg_rate
FROM d GROUP BY ALL
