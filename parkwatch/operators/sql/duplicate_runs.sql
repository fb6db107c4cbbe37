-- local half-hour slots holding more than one capture of a site
WITH s AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, captured_at + INTERVAL 10 HOUR) AS slot_start FROM captures
)
SELECT site, slot_start, count(*) AS runs, list(run_id ORDER BY run_id) AS run_ids,
       count(DISTINCT (coalesce(parking_body, chr(0)), coalesce(traffic_body, chr(0)), coalesce(page_body, chr(0)))) = 1
         AND count(parking_body) IN (0, count(*)) AND count(traffic_body) IN (0, count(*))
         AND count(page_body) IN (0, count(*)) AS same_bodies
FROM s GROUP BY ALL HAVING count(*) >= 2
