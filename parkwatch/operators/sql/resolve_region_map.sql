-- each accepted parking run's map: the page's first pairs, or the whole fallback of its site
WITH {{parking_runs}}
SELECT run_id, map_ids[i + 1] AS region_id, map_letters[i + 1] AS letter, map_source AS source
FROM runs, unnest(range(coalesce(len(map_ids), 0))) AS t(i)
WHERE parking_accepted AND list_position(map_ids, map_ids[i + 1]) = i + 1
