-- local (fixed UTC+10) retrieval time in whole seconds and its date
SELECT run_id, site, date_trunc('second', captured_at + INTERVAL 10 HOUR) AS retrieved_at,
       CAST(date_trunc('second', captured_at + INTERVAL 10 HOUR) AS DATE) AS start_date
FROM captures
