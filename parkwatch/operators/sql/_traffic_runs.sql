-- fragment: every capture with its traffic verdict and forecast rows, from the JSON text
tc AS (
  SELECT *, date_trunc('second', captured_at + INTERVAL 10 HOUR) AS retrieved_at,
         CASE WHEN traffic_body IS NULL THEN 'missing'
              WHEN json_valid(traffic_body) AND json_type(traffic_body) = 'OBJECT' THEN 'ok'
              ELSE 'malformed' END AS traffic_state,
         CASE WHEN json_valid(traffic_body) AND json_type(traffic_body) = 'OBJECT'
              AND json_type(CASE WHEN json_valid(traffic_body) THEN traffic_body END, '$.traffic.days') = 'ARRAY'
              THEN json_extract(CASE WHEN json_valid(traffic_body) THEN traffic_body END, '$.traffic.days[*]') END AS days
  FROM captures
), th AS (
  SELECT tc.run_id, CAST(d AS INTEGER) AS day_pos, CAST(h AS INTEGER) AS hour_pos,
         tc.days[d + 1] AS dj, json_extract(tc.days[d + 1], '$.hours[*]')[h + 1] AS hj
  FROM tc, unnest(range(len(tc.days))) AS a(d),
       unnest(range(coalesce(len(json_extract(tc.days[d + 1], '$.hours[*]')), 0))) AS b(h)
  WHERE tc.traffic_state = 'ok'
), tv AS (
  SELECT *, json_extract_string(hj, '$.timestamp') AS ts,
         CASE WHEN json_extract_string(hj, '$.timestamp') IS NULL THEN NULL
              WHEN contains(json_extract_string(hj, '$.timestamp'), 'T')
              THEN try_cast(split_part(left(json_extract_string(hj, '$.timestamp'), 13), 'T', 2) AS INTEGER)
              ELSE 0 END AS hour
  FROM th
), hour_ok AS (
  SELECT run_id, bool_and(json_type(hj) = 'OBJECT' AND ts IS NOT NULL AND hour IS NOT NULL
           AND json_type(hj, '$.timestamp') = 'VARCHAR'
           AND json_type(hj, '$.occupancy') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           AND json_exists(hj, '$.alertLevel')) AS ok
  FROM tv GROUP BY run_id
), day_ok AS (
  SELECT tc.run_id, list_bool_and(list_transform(tc.days, lambda dj: json_type(dj) = 'OBJECT'
            AND json_exists(dj, '$.datestamp') AND json_type(dj, '$.hours') = 'ARRAY'
         ) || [true]) AS ok
  FROM tc
), truns AS (
  SELECT tc.*, tc.traffic_state = 'ok' AND tc.days IS NOT NULL AND day_ok.ok
               AND coalesce(hour_ok.ok, true) AS traffic_accepted
  FROM tc JOIN day_ok USING (run_id) LEFT JOIN hour_ok USING (run_id)
), trow AS (
  SELECT r.run_id, r.site, r.retrieved_at, tv.day_pos, tv.hour_pos,
         try_cast(json_extract_string(tv.dj, '$.datestamp') AS DATE) AS datestamp, tv.hour,
         round(CAST(json_extract(tv.hj, '$.occupancy') AS DOUBLE), 6) AS occupancy,
         json_extract_string(tv.hj, '$.alertLevel') AS alert_level
  FROM truns r JOIN tv USING (run_id)
  WHERE r.traffic_accepted
)
