-- The clean record table: each (topic, partition, offset) once.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM telemetry_raw
