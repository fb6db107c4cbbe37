-- stretches of consecutive accepted runs whose totals and elements are all the same
WITH {{parking_runs}},
s AS (
  SELECT site, run_id, captured_at, {'o': json_extract_string(pj, '$.totalOccupied'), 'v': json_extract_string(pj, '$.totalVacant'),
    'e': list_sort(list_transform(els, lambda e: [coalesce('=' || json_extract_string(e, '$.id'), ''),
           coalesce('=' || json_extract_string(e, '$.occupied'), ''), coalesce('=' || json_extract_string(e, '$.vacant'), '')]))} AS shown
  FROM pr WHERE parking_accepted
), m AS (
  SELECT *, CAST(lag(shown) OVER w IS DISTINCT FROM shown OR row_number() OVER w = 1 AS INTEGER) AS fresh
  FROM s WINDOW w AS (PARTITION BY site ORDER BY captured_at, run_id)
), g AS (SELECT *, sum(fresh) OVER (PARTITION BY site ORDER BY captured_at, run_id) AS n FROM m)
SELECT site, arg_min(run_id, (captured_at, run_id)) AS first_run_id, min(captured_at) AS frozen_from,
       max(captured_at) AS frozen_until, count(*) AS runs
FROM g GROUP BY site, n HAVING count(*) > 1
