-- Each raw key with its repaired device key and distinct record count.
SELECT key AS raw_key, coalesce(key, 'default-key') AS device, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM telemetry_raw)
GROUP BY key
