-- Tumbling 1-minute window of each distinct record, aligned to the epoch.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM telemetry_raw
)
SELECT topic, "partition", "offset", "timestamp", 1 AS window_minutes,
       "timestamp" - to_microseconds(((epoch_us("timestamp") % 60000000) + 60000000) % 60000000) AS window_start,
       "timestamp" - to_microseconds(((epoch_us("timestamp") % 60000000) + 60000000) % 60000000)
         + INTERVAL 1 MINUTE AS window_end
FROM r
