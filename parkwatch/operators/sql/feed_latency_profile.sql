-- whole seconds from capture to landing per site and local day of capture
WITH d AS (
  SELECT site, CAST(captured_at + INTERVAL 10 HOUR AS DATE) AS local_date,
         CAST(floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS delay
  FROM captures
)
SELECT site, local_date, count(*) AS runs, min(delay) AS min_seconds, quantile_disc(delay, 0.5) AS p50_seconds,
       quantile_disc(delay, 0.9) AS p90_seconds, quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM d GROUP BY ALL
