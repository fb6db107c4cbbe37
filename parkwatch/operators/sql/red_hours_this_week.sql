-- RED hours per day for the week from 2024-06-15 12:00, judged by the latest version then
WITH d AS (
  SELECT * FROM traffic_history
  WHERE retrieved_at <= TIMESTAMP '2024-06-15 12:00:00'
    AND datestamp BETWEEN DATE '2024-06-15' AND DATE '2024-06-21' AND hour BETWEEN 0 AND 23
), l AS (
  SELECT site, datestamp, hour, max(retrieved_at) AS t FROM d GROUP BY ALL
), r AS (
  SELECT l.site, l.datestamp, l.hour, bool_or(d.alert_level = 'RED') AS red
  FROM l JOIN d ON d.site = l.site AND d.datestamp = l.datestamp AND d.hour = l.hour
   AND d.retrieved_at = l.t GROUP BY ALL
)
SELECT site, datestamp, count(*) AS red_hours FROM r WHERE red GROUP BY ALL
