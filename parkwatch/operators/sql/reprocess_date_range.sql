-- parking history after rebuilding local dates 2024-03-01..2024-03-07 from the captures
WITH {{parking_runs}}
SELECT * FROM parking_history
WHERE CAST(retrieved_at AS DATE) NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
UNION ALL
SELECT site, retrieved_at, car_park, occupied, vacant, total_occupied, total_vacant FROM prow
WHERE CAST(retrieved_at AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
