-- runs whose page gives a letter other region ids than the page before that named it
WITH m AS (
  SELECT run_id, site, captured_at,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 1) AS ids,
    regexp_extract_all(page_body, '"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"', 2) AS names
  FROM captures
), s AS (
  SELECT run_id, site, captured_at, names[i + 1][1] AS letter, list(ids[i + 1] ORDER BY ids[i + 1]) AS region_ids
  FROM m, unnest(range(len(ids))) AS t(i) WHERE list_position(ids, ids[i + 1]) = i + 1 GROUP BY ALL
), p AS (
  SELECT *, lag(region_ids) OVER w AS old_ids, lag(captured_at) OVER w AS last_seen_at
  FROM s WINDOW w AS (PARTITION BY site, letter ORDER BY captured_at, run_id)
), f AS (SELECT site, car_park AS letter, list(region_id) AS known FROM region_fallback GROUP BY ALL)
SELECT p.site, p.letter, run_id, captured_at AS changed_at, last_seen_at, old_ids AS old_region_ids,
       region_ids AS new_region_ids, coalesce(list_has_all(known, region_ids), false) AS in_fallback
FROM p LEFT JOIN f USING (site, letter) WHERE old_ids <> region_ids
