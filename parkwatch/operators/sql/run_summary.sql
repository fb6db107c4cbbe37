-- one line per run: verdicts, rows, map source, unknown ids, coverage
WITH {{parking_runs}}, {{traffic_runs}}, pc AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE car_park = '?') AS unknown,
         list(DISTINCT car_park) AS seen FROM prow GROUP BY run_id
), tcnt AS (SELECT run_id, count(*) AS n FROM trow GROUP BY run_id)
SELECT r.run_id, r.site, r.retrieved_at, r.parking_accepted, t.traffic_accepted,
       CAST(coalesce(pc.n, 0) AS BIGINT) AS parking_rows, CAST(coalesce(tcnt.n, 0) AS BIGINT) AS traffic_rows,
       CASE WHEN r.parking_accepted THEN r.map_source = 'fallback' END AS used_fallback,
       CAST(coalesce(pc.unknown, 0) AS BIGINT) AS unknown_rows,
       CASE WHEN r.parking_accepted THEN
         len(list_filter(['A','B','C','E','F'], lambda x: NOT list_contains(coalesce(pc.seen, []), x))) > 0
         OR len(list_filter(coalesce(pc.seen, []), lambda x: x NOT IN ('A','B','C','E','F'))) > 0 END AS mismatch
FROM runs r JOIN truns t USING (run_id) LEFT JOIN pc USING (run_id) LEFT JOIN tcnt USING (run_id)
