-- One audit line per distinct record.
SELECT DISTINCT topic, "partition", "offset",
       'Topic : ' || topic || ', message : ' || coalesce(value, 'null') AS line
FROM telemetry_raw
