-- one row per site, retrieval time and published totals, with the site occupancy rate
SELECT DISTINCT site, retrieved_at, total_occupied, total_vacant,
       CASE WHEN total_occupied + total_vacant > 0
            THEN total_occupied / (total_occupied + total_vacant) END AS site_rate
FROM parking_history
