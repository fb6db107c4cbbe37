-- runs and rejected feeds per site, local date and feed
WITH {{parking_runs}}, {{traffic_runs}}, f AS (
  SELECT site, CAST(captured_at + INTERVAL 10 HOUR AS DATE) AS local_date, 'parking' AS feed,
         NOT parking_accepted AS rejected, parking_body IS NULL AS no_body FROM runs
  UNION ALL
  SELECT site, CAST(captured_at + INTERVAL 10 HOUR AS DATE), 'traffic', NOT traffic_accepted,
         traffic_body IS NULL FROM truns
)
SELECT site, local_date, feed, count(*) AS runs, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE rejected AND no_body) AS missing_body
FROM f GROUP BY ALL
