-- current forecast hours and RED hours per site and week starting Monday
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d)
SELECT site, CAST(date_trunc('week', datestamp) AS DATE) AS week_start, count(*) AS forecast_hours,
       count(*) FILTER (WHERE alert_level = 'RED') AS red_hours
FROM l WHERE rn = 1 AND hour BETWEEN 0 AND 23 GROUP BY ALL
