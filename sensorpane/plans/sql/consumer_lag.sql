-- Each group's latest position, end offset, lag and distinct records behind, per partition.
WITH c AS (
  SELECT DISTINCT * FROM offset_commits
), latest AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time FROM (
    SELECT *, row_number() OVER (
      PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM c)
  WHERE rn = 1
), r AS (
  SELECT DISTINCT topic, "partition", "offset" FROM telemetry_raw
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition"
), behind AS (
  SELECT l.group_id, l.topic, l."partition", count(*) AS records_behind
  FROM latest l JOIN r ON r.topic = l.topic AND r."partition" = l."partition" AND r."offset" >= l.committed_offset
  GROUP BY ALL
)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.commit_time, e.end_offset,
       e.end_offset - l.committed_offset AS lag,
       coalesce(b.records_behind, 0) AS records_behind
FROM latest l
LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
LEFT JOIN behind b ON b.group_id = l.group_id AND b.topic = l.topic AND b."partition" = l."partition"
