-- forecast rows with their local retrieval date
SELECT *, CAST(retrieved_at AS DATE) AS retrieved_date FROM traffic_history
