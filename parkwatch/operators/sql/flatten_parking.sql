-- elements of every accepted parking body before labelling
WITH {{parking_runs}}
SELECT run_id, pos, retrieved_at, region_id, occupied, vacant, total_occupied, total_vacant FROM prow
