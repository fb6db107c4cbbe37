-- for each time a car park filled up: the RED versions that led up to it without a break
WITH e AS (SELECT site, car_park, episode_start FROM (
{{full_episode_starts}}
) WHERE car_park IN ('A','B','C','E','F')),
v AS (
  SELECT site, car_park, episode_start, t.retrieved_at,
         coalesce(arg_max(coalesce(alert_level, ''), (occupancy, coalesce(alert_level, ''))) = 'RED', false) AS red
  FROM e JOIN traffic_history t USING (site)
  WHERE datestamp = CAST(episode_start AS DATE) AND t.hour = hour(episode_start) AND t.retrieved_at < episode_start
  GROUP BY ALL
), q AS (
  SELECT site, car_park, episode_start, count(*) AS versions, arg_max(red, retrieved_at) AS warned,
         max(retrieved_at) FILTER (NOT red) AS calm FROM v GROUP BY ALL
), w AS (
  SELECT site, car_park, episode_start, min(retrieved_at) AS warned_since FROM v JOIN q USING (site, car_park, episode_start)
  WHERE warned AND (calm IS NULL OR retrieved_at > calm) GROUP BY ALL
)
SELECT site, car_park, episode_start, coalesce(versions, 0) AS versions, warned, warned_since,
       CAST(floor(epoch(episode_start - warned_since) / 60) AS BIGINT) AS notice_minutes
FROM e LEFT JOIN q USING (site, car_park, episode_start) LEFT JOIN w USING (site, car_park, episode_start)
