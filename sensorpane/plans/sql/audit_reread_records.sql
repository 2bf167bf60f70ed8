-- Raw records the audit group read again after resetting to an earlier offset.
WITH c AS (
  SELECT DISTINCT * FROM offset_commits
), o AS (
  SELECT group_id, topic, "partition", commit_time, committed_offset,
         lag(committed_offset) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS previous_offset
  FROM c
), resets AS (
  SELECT topic, "partition", previous_offset, committed_offset
  FROM o WHERE group_id = 'raw-logger' AND committed_offset < previous_offset
), r AS (
  SELECT DISTINCT topic, "partition", "offset" FROM telemetry_raw
)
SELECT r.topic, r."partition", r."offset", count(*) + 1 AS reads
FROM r JOIN resets x
  ON r.topic = x.topic AND r."partition" = x."partition"
 AND x.committed_offset <= r."offset" AND r."offset" < x.previous_offset
GROUP BY r.topic, r."partition", r."offset"
