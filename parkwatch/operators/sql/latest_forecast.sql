-- current version of every site, day and hour, with its number of versions
WITH d AS (SELECT * FROM traffic_history WHERE datestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY site, datestamp, hour
        ORDER BY retrieved_at DESC, occupancy DESC, alert_level DESC NULLS LAST) AS rn FROM d),
v AS (SELECT site, datestamp, hour, count(DISTINCT retrieved_at) AS versions FROM d GROUP BY ALL)
SELECT r.site, r.datestamp, r.hour, r.retrieved_at, r.occupancy, r.alert_level, v.versions
FROM r JOIN v USING (site, datestamp, hour) WHERE rn = 1
