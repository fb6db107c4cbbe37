-- accepted parking runs per site and local date, those on the fallback map and their '?' rows
WITH {{parking_runs}}, u AS (SELECT run_id, count(*) AS n FROM prow WHERE car_park = '?' GROUP BY run_id)
SELECT r.site, CAST(r.retrieved_at AS DATE) AS local_date, count(*) AS runs,
       count(*) FILTER (WHERE r.map_source = 'fallback') AS fallback_runs,
       CAST(coalesce(sum(u.n) FILTER (WHERE r.map_source = 'fallback'), 0) AS BIGINT) AS unknown_rows
FROM runs r LEFT JOIN u USING (run_id) WHERE r.parking_accepted GROUP BY ALL
