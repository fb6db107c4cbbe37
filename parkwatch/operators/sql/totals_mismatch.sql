-- published totals beside the sums of the elements, per accepted parking run
WITH {{parking_runs}}, s AS (
  SELECT run_id, sum(occupied) AS so, sum(vacant) AS sv FROM prow GROUP BY run_id
)
SELECT r.run_id, r.site,
       try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalOccupied')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalOccupied')) END AS BIGINT) AS total_occupied,
       CAST(coalesce(s.so, 0) AS BIGINT) AS sum_occupied,
       try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalOccupied')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalOccupied')) END AS BIGINT) - CAST(coalesce(s.so, 0) AS BIGINT) AS diff_occupied,
       try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalVacant')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalVacant')) END AS BIGINT) AS total_vacant,
       CAST(coalesce(s.sv, 0) AS BIGINT) AS sum_vacant,
       try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalVacant')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalVacant')) END AS BIGINT) - CAST(coalesce(s.sv, 0) AS BIGINT) AS diff_vacant
FROM runs r LEFT JOIN s USING (run_id) WHERE r.parking_accepted
