-- captures that landed more than an hour after capture
SELECT run_id, site, captured_at, landed_at,
       CAST((epoch_us(landed_at) - epoch_us(captured_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM captures WHERE epoch_us(landed_at) - epoch_us(captured_at) > 3600000000
