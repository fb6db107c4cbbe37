-- fallback map with each site's newest complete page in the place of its old entries
WITH m AS (
  SELECT run_id, site, captured_at,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1) AS ids,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2) AS names
  FROM captures
), l AS (
  SELECT run_id, site, captured_at, ids[i + 1] AS region_id, names[i + 1][1] AS letter
  FROM m, unnest(range(len(ids))) AS t(i) WHERE list_position(ids, ids[i + 1]) = i + 1 AND names[i + 1][1] <> 'D'
), n AS (
  SELECT site, run_id FROM l GROUP BY site, run_id, captured_at HAVING count(DISTINCT letter) = 5
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY captured_at DESC, run_id DESC) = 1
)
SELECT site, region_id, letter AS car_park, run_id AS page_run_id FROM l SEMI JOIN n USING (site, run_id)
UNION ALL
SELECT DISTINCT site, region_id, car_park, NULL FROM region_fallback ANTI JOIN n USING (site)
