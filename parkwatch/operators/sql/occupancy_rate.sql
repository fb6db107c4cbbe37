-- share of spaces in use per parking row
SELECT site, retrieved_at, car_park, occupied + vacant AS capacity,
       CASE WHEN occupied + vacant > 0 THEN occupied / (occupied + vacant) END AS rate
FROM parking_history
