-- Records the statistics group reprocesses when rewound to its positions at 2025-06-02 02:00 UTC.
WITH recs AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM telemetry_raw
), pos AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (
      PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits
    WHERE group_id = 'window-stats' AND commit_time <= TIMESTAMPTZ '2025-06-02 02:00:00+00')
  WHERE rn = 1
)
SELECT recs.key, recs.value, recs.topic, recs."partition", recs."offset", recs."timestamp"
FROM recs LEFT JOIN pos ON recs.topic = pos.topic AND recs."partition" = pos."partition"
WHERE pos.committed_offset IS NULL OR recs."offset" >= pos.committed_offset
