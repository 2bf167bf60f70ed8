-- Silences longer than 5 minutes between consecutive records of a device.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'default-key') AS device, "timestamp"
  FROM telemetry_raw
), g AS (
  SELECT device, "timestamp" AS gap_end,
         lag("timestamp") OVER (PARTITION BY device ORDER BY "timestamp") AS gap_start
  FROM r
)
SELECT device, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 300000000
