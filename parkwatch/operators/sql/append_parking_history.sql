-- the stored parking history plus the parking rows ingested from the captures
WITH {{parking_runs}}
SELECT * FROM parking_history
UNION ALL
SELECT site, retrieved_at, car_park, occupied, vacant, total_occupied, total_vacant FROM prow
