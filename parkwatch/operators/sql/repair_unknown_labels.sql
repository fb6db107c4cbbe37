-- labels of the parking history, unknown ids named by the site's nearest page or its fallback map
WITH {{parking_runs}},
m AS (
  SELECT site, captured_at, run_id, page_ids[i + 1] AS region_id, page_letters[i + 1] AS letter
  FROM pm, unnest(range(len(page_ids))) AS t(i) WHERE list_position(page_ids, page_ids[i + 1]) = i + 1
), f AS (SELECT site, region_id, min(car_park) AS letter FROM region_fallback GROUP BY ALL),
x AS (
  SELECT p.*, coalesce(
      (SELECT arg_max(letter, (m.captured_at, m.run_id)) FROM m WHERE m.site = p.site AND m.region_id = p.region_id
         AND (m.captured_at, m.run_id) < (p.captured_at, p.run_id)),
      (SELECT arg_min(letter, (m.captured_at, m.run_id)) FROM m WHERE m.site = p.site AND m.region_id = p.region_id
         AND (m.captured_at, m.run_id) > (p.captured_at, p.run_id))) AS page_letter,
    (SELECT letter FROM f WHERE f.site = p.site AND f.region_id = p.region_id) AS fallback_letter
  FROM prow p
)
SELECT run_id, pos, site, retrieved_at,
       CASE WHEN car_park <> '?' THEN car_park ELSE coalesce(page_letter, fallback_letter, '?') END AS car_park,
       CASE WHEN car_park <> '?' THEN 'run' WHEN page_letter IS NOT NULL THEN 'page'
            WHEN fallback_letter IS NOT NULL THEN 'fallback' ELSE 'none' END AS label_source,
       occupied, vacant, total_occupied, total_vacant
FROM x
