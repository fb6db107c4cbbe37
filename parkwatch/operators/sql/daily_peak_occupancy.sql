-- highest occupied per car park and local day, and the first time it was reached
WITH d AS (SELECT *, CAST(retrieved_at AS DATE) AS local_date FROM parking_history WHERE occupied IS NOT NULL),
p AS (SELECT site, car_park, local_date, max(occupied) AS peak_occupied, count(*) AS observations
      FROM d GROUP BY ALL)
SELECT p.site, p.car_park, p.local_date, p.peak_occupied,
       (SELECT min(d.retrieved_at) FROM d WHERE d.site = p.site AND d.car_park = p.car_park
          AND d.local_date = p.local_date AND d.occupied = p.peak_occupied) AS peak_at,
       p.observations
FROM p
