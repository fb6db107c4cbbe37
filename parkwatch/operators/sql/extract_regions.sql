-- every literal region pair in each page, in order
WITH m AS (
  SELECT run_id,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1) AS ids,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2) AS names
  FROM captures WHERE page_body IS NOT NULL
)
SELECT run_id, CAST(i AS INTEGER) AS pos, ids[i + 1] AS region_id, names[i + 1] AS region_name,
       names[i + 1][1] AS letter
FROM m, unnest(range(len(ids))) AS t(i)
