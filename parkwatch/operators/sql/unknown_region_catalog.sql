-- region ids that could not be labelled, per site, with where they are known
WITH {{parking_runs}}, u AS (
  SELECT site, region_id, count(*) AS rows, count(DISTINCT run_id) AS runs,
         min(captured_at) AS first_seen, max(captured_at) AS last_seen
  FROM prow WHERE car_park = '?' AND region_id IS NOT NULL GROUP BY ALL
), pg AS (
  SELECT DISTINCT site, unnest(regexp_extract_all(page_body,
    '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1)) AS region_id
  FROM captures WHERE page_body IS NOT NULL
)
SELECT u.site, u.region_id, u.rows, u.runs, u.first_seen, u.last_seen,
       EXISTS (SELECT 1 FROM region_fallback f WHERE f.site = u.site AND f.region_id = u.region_id) AS in_fallback,
       EXISTS (SELECT 1 FROM pg WHERE pg.site = u.site AND pg.region_id = u.region_id) AS in_any_page
FROM u
