-- daily health line per site
WITH {{parking_runs}}, {{traffic_runs}}, pc AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE car_park = '?') AS unknown,
         list(DISTINCT car_park) AS seen FROM prow GROUP BY run_id
), tcnt AS (SELECT run_id, count(*) AS n FROM trow GROUP BY run_id),
s AS (
  SELECT r.site, CAST(r.retrieved_at AS DATE) AS local_date, r.parking_accepted, t.traffic_accepted,
         coalesce(pc.n, 0) AS parking_rows, coalesce(tcnt.n, 0) AS traffic_rows,
         coalesce(pc.unknown, 0) AS unknown_rows,
         r.parking_accepted AND r.map_source = 'fallback' AS used_fallback,
         r.parking_accepted AND (
           len(list_filter(['A','B','C','E','F'], lambda x: NOT list_contains(coalesce(pc.seen, []), x))) > 0
           OR len(list_filter(coalesce(pc.seen, []), lambda x: x NOT IN ('A','B','C','E','F'))) > 0) AS mismatch
  FROM runs r JOIN truns t USING (run_id) LEFT JOIN pc USING (run_id) LEFT JOIN tcnt USING (run_id)
)
SELECT site, local_date, count(*) AS runs, count(*) FILTER (WHERE parking_accepted) AS parking_accepted,
       count(*) FILTER (WHERE traffic_accepted) AS traffic_accepted,
       CAST(sum(parking_rows) AS BIGINT) AS parking_rows, CAST(sum(traffic_rows) AS BIGINT) AS traffic_rows,
       CAST(sum(unknown_rows) AS BIGINT) AS unknown_rows,
       count(*) FILTER (WHERE used_fallback) AS fallback_runs, count(*) FILTER (WHERE mismatch) AS mismatched_runs
FROM s GROUP BY ALL
