-- maximal stretches of consecutive full observations (any row with vacant <= 0)
WITH o AS (
  SELECT site, car_park, retrieved_at, bool_or(vacant <= 0) AS is_full
  FROM parking_history WHERE vacant IS NOT NULL GROUP BY ALL
), g AS (
  SELECT *, sum(CASE WHEN is_full THEN 0 ELSE 1 END) OVER (
           PARTITION BY site, car_park ORDER BY retrieved_at ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
), e AS (
  SELECT site, car_park, grp, min(retrieved_at) AS episode_start, count(*) AS observations
  FROM g WHERE is_full GROUP BY ALL
), n AS (
  SELECT site, car_park, grp - 1 AS grp, retrieved_at AS episode_end FROM g WHERE NOT is_full
)
SELECT e.site, e.car_park, e.episode_start, n.episode_end, e.observations
FROM e LEFT JOIN n USING (site, car_park, grp)
