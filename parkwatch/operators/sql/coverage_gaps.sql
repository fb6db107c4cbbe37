-- stretches of consecutive half-hour slots without any capture, per site
WITH s AS (
  SELECT DISTINCT site, time_bucket(INTERVAL 30 MINUTE, captured_at + INTERVAL 10 HOUR) AS slot
  FROM captures
), n AS (
  SELECT site, slot, lead(slot) OVER (PARTITION BY site ORDER BY slot) AS nxt FROM s
)
SELECT site, slot + INTERVAL 30 MINUTE AS gap_start, nxt AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(slot)) // 1800000000 - 1 AS BIGINT) AS missing_slots
FROM n WHERE nxt IS NOT NULL AND nxt > slot + INTERVAL 30 MINUTE
