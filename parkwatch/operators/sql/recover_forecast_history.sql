-- usable forecast hours of every readable body, dated by their own timestamp text
WITH {{traffic_runs}},
x AS (
  SELECT run_id, day_pos, hour_pos, dj, hj, hour AS fed_hour, ts,
         try_cast(regexp_extract(ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{1,2})([^0-9]|$)', 1) AS DATE) AS d,
         try_cast(regexp_extract(ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{1,2})([^0-9]|$)', 2) AS INTEGER) AS h
  FROM tv WHERE json_type(hj, '$.timestamp') = 'VARCHAR' AND json_type(hj, '$.occupancy') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
), y AS (SELECT *, CAST(d + CAST(h = 24 AS INTEGER) AS DATE) AS datestamp, CAST(h % 24 AS INTEGER) AS hour
         FROM x WHERE d IS NOT NULL AND h <= 24)
SELECT r.run_id, r.site, r.retrieved_at, y.datestamp, y.hour, round(CAST(json_extract(hj, '$.occupancy') AS DOUBLE), 6) AS occupancy,
       json_extract_string(hj, '$.alertLevel') AS alert_level,
       NOT (r.traffic_accepted AND try_cast(json_extract_string(dj, '$.datestamp') AS DATE) IS NOT DISTINCT FROM y.datestamp
            AND fed_hour IS NOT DISTINCT FROM y.hour) AS repaired
FROM truns r JOIN y USING (run_id)
