-- apparent capacity per car park: range, most frequent value (ties: greater), distinct values
WITH c AS (
  SELECT site, car_park, occupied + vacant AS capacity, count(*) AS n
  FROM parking_history WHERE occupied IS NOT NULL AND vacant IS NOT NULL GROUP BY ALL
)
SELECT site, car_park, min(capacity) AS min_capacity, max(capacity) AS max_capacity,
       arg_max(capacity, (n, capacity)) AS usual_capacity, count(*) AS distinct_capacities,
       CAST(sum(n) AS BIGINT) AS observations
FROM c GROUP BY ALL
