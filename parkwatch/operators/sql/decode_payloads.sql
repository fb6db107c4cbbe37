-- body states, decoded totals and array sizes per capture
WITH {{parking_runs}}, {{traffic_runs}}
SELECT r.run_id, r.parking_state, t.traffic_state,
       CASE WHEN r.parking_state = 'ok' THEN try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalOccupied')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalOccupied')) END AS BIGINT) END AS total_occupied,
       CASE WHEN r.parking_state = 'ok' THEN try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalVacant')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalVacant')) END AS BIGINT) END AS total_vacant,
       CAST(len(r.els) AS INTEGER) AS n_elements,
       CASE WHEN t.traffic_state = 'ok' THEN CAST(len(t.days) AS INTEGER) END AS n_days,
       CASE WHEN t.traffic_state = 'ok' AND t.days IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(t.days,
            lambda d: coalesce(json_array_length(d, '$.hours'), 0))), 0) AS INTEGER) END AS n_hours
FROM runs r JOIN truns t USING (run_id)
