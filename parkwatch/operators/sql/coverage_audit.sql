-- accepted parking runs whose set of letters differs from A, B, C, E, F
WITH {{parking_runs}}, seen AS (
  SELECT r.run_id, r.site, r.retrieved_at,
         coalesce((SELECT list(DISTINCT p.car_park) FROM prow p WHERE p.run_id = r.run_id), []) AS seen
  FROM runs r WHERE r.parking_accepted
), cmp AS (
  SELECT run_id, site, retrieved_at,
         list_sort(list_filter(['A','B','C','E','F'], lambda x: NOT list_contains(seen, x))) AS missing,
         list_sort(list_filter(seen, lambda x: x NOT IN ('A','B','C','E','F'))) AS extra
  FROM seen
)
SELECT * FROM cmp WHERE len(missing) > 0 OR len(extra) > 0
