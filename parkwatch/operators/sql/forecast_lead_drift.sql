-- distance of each version from the final version, by lead days
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL AND hour BETWEEN 0 AND 23),
v AS (
  SELECT site, datestamp, hour, retrieved_at, max(occupancy) AS occupancy FROM d GROUP BY ALL
), f AS (
  SELECT *, arg_max(occupancy, retrieved_at) OVER (PARTITION BY site, datestamp, hour) AS final
  FROM v
)
SELECT site, CAST(datestamp - CAST(retrieved_at AS DATE) AS INTEGER) AS lead_days, count(*) AS pairs,
       avg(abs(occupancy - final)) AS mean_abs_diff, max(abs(occupancy - final)) AS max_abs_diff
FROM f GROUP BY ALL
