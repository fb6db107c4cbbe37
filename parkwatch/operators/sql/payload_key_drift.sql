-- JSON keys in the feeds that the declared payload schemas do not name
WITH b AS (
  SELECT run_id, captured_at,
         CASE WHEN json_valid(parking_body) AND json_type(parking_body) = 'OBJECT' THEN parking_body END AS pj,
         CASE WHEN json_valid(traffic_body) AND json_type(traffic_body) = 'OBJECT' THEN traffic_body END AS tj
  FROM captures
), k AS (
  SELECT run_id, captured_at, 'parking' AS feed, 'parking_top' AS level, unnest(json_keys(pj)) AS json_key FROM b
  UNION ALL
  SELECT run_id, captured_at, 'parking', 'parking_element', unnest(json_keys(e)) FROM (
    SELECT run_id, captured_at, unnest(CASE WHEN json_type(pj, '$.occupancy') = 'ARRAY' THEN json_extract(pj, '$.occupancy[*]') END) AS e FROM b)
    WHERE json_type(e) = 'OBJECT'
  UNION ALL
  SELECT run_id, captured_at, 'traffic', 'traffic_top', unnest(json_keys(tj)) FROM b
  UNION ALL
  SELECT run_id, captured_at, 'traffic', 'traffic_object', unnest(json_keys(json_extract(tj, '$.traffic'))) FROM b
    WHERE json_type(tj, '$.traffic') = 'OBJECT'
  UNION ALL
  SELECT run_id, captured_at, 'traffic', 'day', unnest(json_keys(d)) FROM (
    SELECT run_id, captured_at, unnest(CASE WHEN json_type(tj, '$.traffic.days') = 'ARRAY' THEN json_extract(tj, '$.traffic.days[*]') END) AS d FROM b)
    WHERE json_type(d) = 'OBJECT'
  UNION ALL
  SELECT run_id, captured_at, 'traffic', 'hour', unnest(json_keys(h)) FROM (
    SELECT run_id, captured_at, unnest(CASE WHEN json_type(d, '$.hours') = 'ARRAY' THEN json_extract(d, '$.hours[*]') END) AS h FROM (
      SELECT run_id, captured_at, unnest(CASE WHEN json_type(tj, '$.traffic.days') = 'ARRAY' THEN json_extract(tj, '$.traffic.days[*]') END) AS d FROM b)
    WHERE json_type(d) = 'OBJECT')
    WHERE json_type(h) = 'OBJECT'
), declared AS (
  SELECT * FROM (VALUES
    ('parking', 'parking_top', 'totalOccupied'), ('parking', 'parking_top', 'totalVacant'),
    ('parking', 'parking_top', 'occupancy'), ('parking', 'parking_element', 'id'),
    ('parking', 'parking_element', 'occupied'), ('parking', 'parking_element', 'vacant'),
    ('traffic', 'traffic_top', 'traffic'), ('traffic', 'traffic_object', 'days'),
    ('traffic', 'day', 'datestamp'), ('traffic', 'day', 'hours'),
    ('traffic', 'hour', 'timestamp'), ('traffic', 'hour', 'occupancy'), ('traffic', 'hour', 'alertLevel')
  ) v(feed, level, json_key)
)
SELECT feed, level, json_key, count(DISTINCT run_id) AS runs, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen
FROM k WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.feed = k.feed AND d.level = k.level AND d.json_key = k.json_key)
GROUP BY ALL
