-- current forecast hours by site and alert level with all subtotals
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d)
SELECT site, alert_level, grouping(site) = 1 AS all_sites, grouping(alert_level) = 1 AS all_levels,
       count(*) AS hours
FROM l WHERE rn = 1 GROUP BY CUBE (site, alert_level)
