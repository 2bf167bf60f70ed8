-- Payload sizes in UTF-8 bytes per device.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'default-key') AS device,
         coalesce(octet_length(encode(value)), 0) AS bytes
  FROM telemetry_raw
)
SELECT device, count(*) AS records, sum(bytes) AS total_bytes, max(bytes) AS max_bytes,
       sum(bytes) / count(*) AS mean_bytes, count_if(bytes > 4096) AS over_4k
FROM r GROUP BY device
