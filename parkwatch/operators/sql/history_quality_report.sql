-- rows failing each data-quality check on both histories
WITH p AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE occupied IS NULL) AS null_occupied,
  count(*) FILTER (WHERE vacant IS NULL) AS null_vacant,
  count(*) FILTER (WHERE total_occupied IS NULL OR total_vacant IS NULL) AS null_totals,
  count(*) FILTER (WHERE vacant < 0) AS negative_vacant,
  count(*) FILTER (WHERE car_park = '?') AS unknown_car_park,
  count(*) FILTER (WHERE car_park NOT IN ('A','B','C','E','F','?')) AS unexpected_car_park,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parking_history)) AS duplicate_rows
  FROM parking_history),
t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE datestamp IS NULL) AS null_datestamp,
  count(*) FILTER (WHERE hour NOT BETWEEN 0 AND 23) AS hour_out_of_range,
  count(*) FILTER (WHERE occupancy > 1.0) AS occupancy_above_one,
  count(*) FILTER (WHERE alert_level IS NULL OR alert_level NOT IN ('GREEN','YELLOW','RED')) AS bad_alert_level,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_history)) AS duplicate_rows
  FROM traffic_history)
SELECT 'parking_history' AS table_name, c.check, c.failing, p.total FROM p,
  (VALUES ('null_occupied'), ('null_vacant'), ('null_totals'), ('negative_vacant'),
          ('unknown_car_park'), ('unexpected_car_park'), ('duplicate_rows')) v(x),
  LATERAL (SELECT v.x AS check, CAST(CASE v.x WHEN 'null_occupied' THEN p.null_occupied
    WHEN 'null_vacant' THEN p.null_vacant WHEN 'null_totals' THEN p.null_totals
    WHEN 'negative_vacant' THEN p.negative_vacant WHEN 'unknown_car_park' THEN p.unknown_car_park
    WHEN 'unexpected_car_park' THEN p.unexpected_car_park ELSE p.duplicate_rows END AS BIGINT) AS failing) c
UNION ALL
SELECT 'traffic_history', c.check, c.failing, t.total FROM t,
  (VALUES ('null_datestamp'), ('hour_out_of_range'), ('occupancy_above_one'),
          ('bad_alert_level'), ('duplicate_rows')) v(x),
  LATERAL (SELECT v.x AS check, CAST(CASE v.x WHEN 'null_datestamp' THEN t.null_datestamp
    WHEN 'hour_out_of_range' THEN t.hour_out_of_range WHEN 'occupancy_above_one' THEN t.occupancy_above_one
    WHEN 'bad_alert_level' THEN t.bad_alert_level ELSE t.duplicate_rows END AS BIGINT) AS failing) c
