-- every name each site's pages gave each region id
WITH m AS (
  SELECT run_id, site, captured_at,
    unnest(regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1)) AS region_id,
    unnest(regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2)) AS region_name
  FROM captures WHERE page_body IS NOT NULL
)
SELECT site, region_id, region_name, count(DISTINCT run_id) AS runs, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen
FROM m GROUP BY ALL
