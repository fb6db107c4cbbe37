-- latest known counts of every car park at the end of every half hour
WITH o AS (
  SELECT site, car_park, retrieved_at, occupied, vacant, time_bucket(INTERVAL 30 MINUTE, retrieved_at) AS slot
  FROM parking_history WHERE car_park IN ('A','B','C','E','F') AND occupied IS NOT NULL AND vacant IS NOT NULL
), s AS (
  SELECT site, car_park, unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot_start
  FROM o GROUP BY site, car_park
), l AS (
  SELECT site, car_park, slot, max((retrieved_at, occupied, vacant)) AS v FROM o GROUP BY ALL
)
SELECT s.site, s.car_park, s.slot_start, v[2] AS occupied, v[3] AS vacant, v[1] AS observed_at
FROM s ASOF JOIN l ON s.site = l.site AND s.car_park = l.car_park AND s.slot_start >= l.slot
