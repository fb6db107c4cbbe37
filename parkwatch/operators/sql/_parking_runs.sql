-- fragment: every capture with its parking verdict, decoded from the JSON text
c AS (
  SELECT *, date_trunc('second', captured_at + INTERVAL 10 HOUR) AS retrieved_at,
         CASE WHEN parking_body IS NULL THEN 'missing'
              WHEN json_valid(parking_body) AND json_type(parking_body) = 'OBJECT' THEN 'ok'
              ELSE 'malformed' END AS parking_state,
         CASE WHEN json_valid(parking_body) AND json_type(parking_body) = 'OBJECT' THEN parking_body END AS pj
  FROM captures
), pe AS (
  SELECT *, CASE WHEN json_type(pj, '$.occupancy') = 'ARRAY'
                 THEN json_extract(pj, '$.occupancy[*]') END AS els
  FROM c
), pr AS (
  SELECT *, parking_state = 'ok'
      AND coalesce(json_exists(pj, '$.totalOccupied') AND json_exists(pj, '$.totalVacant'), false)
      AND els IS NOT NULL
      AND list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT'
            AND json_exists(e, '$.id') AND json_exists(e, '$.occupied') AND json_exists(e, '$.vacant')
          ) || [true]) AS parking_accepted
  FROM pe
), fb AS (
  SELECT site, list(region_id ORDER BY region_id, car_park) AS fb_ids,
         list(car_park ORDER BY region_id, car_park) AS fb_letters
  FROM (SELECT DISTINCT site, region_id, car_park FROM region_fallback) GROUP BY site
), pm AS (
  SELECT pr.*, regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1) AS page_ids,
         list_transform(regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2), lambda x: x[1]) AS page_letters,
         fb.fb_ids, fb.fb_letters
  FROM pr LEFT JOIN fb USING (site)
), runs AS (
  SELECT *, coalesce(len(page_ids), 0) > 0 AS use_page,
         CASE WHEN parking_accepted THEN CASE WHEN coalesce(len(page_ids), 0) > 0 THEN 'page' ELSE 'fallback' END END AS map_source,
         CASE WHEN coalesce(len(page_ids), 0) > 0 THEN page_ids ELSE fb_ids END AS map_ids,
         CASE WHEN coalesce(len(page_ids), 0) > 0 THEN page_letters ELSE fb_letters END AS map_letters
  FROM pm
), prow AS (
  SELECT r.run_id, r.site, r.captured_at, r.retrieved_at, r.map_source, CAST(i AS INTEGER) AS pos,
         json_extract_string(r.els[i + 1], '$.id') AS region_id,
         try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.els[i + 1], '$.occupied')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.els[i + 1], '$.occupied')) END AS BIGINT) AS occupied,
         try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.els[i + 1], '$.vacant')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.els[i + 1], '$.vacant')) END AS BIGINT) AS vacant,
         try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalOccupied')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalOccupied')) END AS BIGINT) AS total_occupied,
         try_cast(CASE WHEN regexp_full_match(trim(json_extract_string(r.pj, '$.totalVacant')), '[+-]?[0-9]+') THEN trim(json_extract_string(r.pj, '$.totalVacant')) END AS BIGINT) AS total_vacant,
         CASE WHEN json_extract_string(r.els[i + 1], '$.id') IS NULL THEN '?'
              ELSE coalesce(r.map_letters[list_position(r.map_ids, json_extract_string(r.els[i + 1], '$.id'))], '?') END AS car_park
  FROM runs r, unnest(range(len(r.els))) AS t(i)
  WHERE r.parking_accepted
)
