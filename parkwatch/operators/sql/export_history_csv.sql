-- parking rows as the CSV text written for them
SELECT coalesce(site, '') AS site, coalesce(strftime(retrieved_at, '%Y-%m-%d %H:%M:%S'), '') AS retrieved_at,
       coalesce(car_park, '') AS car_park, coalesce(CAST(occupied AS VARCHAR), '') AS occupied,
       coalesce(CAST(vacant AS VARCHAR), '') AS vacant,
       coalesce(CAST(total_occupied AS VARCHAR), '') AS total_occupied,
       coalesce(CAST(total_vacant AS VARCHAR), '') AS total_vacant
FROM parking_history
