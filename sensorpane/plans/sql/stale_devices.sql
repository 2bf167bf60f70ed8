-- Devices silent during the last 15 minutes before the newest record.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'default-key') AS device, "timestamp"
  FROM telemetry_raw
), d AS (
  SELECT device, max("timestamp") AS last_seen FROM r GROUP BY device
), m AS (
  SELECT max("timestamp") AS newest FROM r
)
SELECT device, last_seen, (epoch_us(newest) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM d CROSS JOIN m
WHERE epoch_us(last_seen) < epoch_us(newest) - 900000000
