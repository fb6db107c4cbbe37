-- fragment: the full observations that follow one with space, or nothing
SELECT site, car_park, retrieved_at AS episode_start FROM (
  SELECT *, lag(is_full) OVER (PARTITION BY site, car_park ORDER BY retrieved_at) AS was_full
  FROM (SELECT site, car_park, retrieved_at, bool_or(vacant <= 0) AS is_full
        FROM parking_history WHERE vacant IS NOT NULL GROUP BY ALL)
) WHERE is_full AND was_full IS NOT true
