-- occupancy range under each alert level text as stored
SELECT alert_level, count(*) AS rows, min(occupancy) AS min_occupancy,
       max(occupancy) AS max_occupancy, avg(occupancy) AS avg_occupancy
FROM traffic_history GROUP BY ALL
