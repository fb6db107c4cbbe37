-- validity intervals of the letter pages gave each region id
WITH m AS (
  SELECT run_id, site, captured_at,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1) AS ids,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2) AS names
  FROM captures WHERE page_body IS NOT NULL
), f AS (
  SELECT run_id, site, captured_at, ids[i + 1] AS region_id, names[i + 1][1] AS letter
  FROM m, unnest(range(len(ids))) AS t(i) WHERE list_position(ids, ids[i + 1]) = i + 1
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> letter THEN 1 ELSE 0 END)
              OVER (PARTITION BY site, region_id ORDER BY captured_at, run_id ROWS UNBOUNDED PRECEDING) AS isl
  FROM (SELECT *, lag(letter) OVER (PARTITION BY site, region_id ORDER BY captured_at, run_id) AS prev FROM f)
), i AS (
  SELECT site, region_id, isl, any_value(letter) AS letter, min(captured_at) AS valid_from, count(*) AS runs
  FROM g GROUP BY ALL
)
SELECT site, region_id, letter, valid_from,
       lead(valid_from) OVER (PARTITION BY site, region_id ORDER BY isl) AS valid_to, runs
FROM i
