-- Devices found in at least two topic partitions.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'default-key') AS device FROM telemetry_raw
)
SELECT device, count(DISTINCT (topic, "partition")) AS partitions, count(*) AS records
FROM r GROUP BY device
HAVING count(DISTINCT (topic, "partition")) >= 2
