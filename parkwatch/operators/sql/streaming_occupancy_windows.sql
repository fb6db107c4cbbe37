-- parking rows and mean occupied per car park and clock hour, over all captures
WITH {{parking_runs}}
SELECT site, car_park, date_trunc('hour', retrieved_at) AS window_start, count(*) AS rows,
       avg(occupied) AS avg_occupied
FROM prow GROUP BY ALL
