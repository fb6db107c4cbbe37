-- the parking history built by streaming the captures: the same rows as the batch ingest
WITH {{parking_runs}}
SELECT run_id, site, retrieved_at, car_park, occupied, vacant, total_occupied, total_vacant FROM prow
