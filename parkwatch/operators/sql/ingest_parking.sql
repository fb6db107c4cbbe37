-- parking history rows of every accepted parking body, labelled with the run's map
WITH {{parking_runs}}
SELECT run_id, site, retrieved_at, car_park, occupied, vacant, total_occupied, total_vacant FROM prow
