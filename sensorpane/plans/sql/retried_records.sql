-- Producer retries: one message (topic, partition, key, value, timestamp) under several offsets.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM telemetry_raw
)
SELECT topic, "partition", min("offset") AS first_offset, key, "timestamp", count(*) AS copies
FROM r
GROUP BY topic, "partition", key, value, "timestamp"
HAVING count(*) >= 2
