-- elements whose region id is not in their run's map
WITH {{parking_runs}}
SELECT run_id, pos, site, retrieved_at, region_id, map_source FROM prow WHERE car_park = '?'
