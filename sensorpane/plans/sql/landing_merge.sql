-- The record table after merging the next landing.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT * FROM telemetry_raw UNION ALL SELECT * FROM telemetry_increment)
