-- letter from the run's map for every element, '?' when unknown
WITH {{parking_runs}}
SELECT run_id, pos, region_id, car_park FROM prow
