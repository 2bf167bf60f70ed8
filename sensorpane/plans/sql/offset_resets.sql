-- Commits that move a group's position backwards.
WITH c AS (
  SELECT DISTINCT * FROM offset_commits
), o AS (
  SELECT group_id, topic, "partition", commit_time, committed_offset,
         lag(committed_offset) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS previous_offset
  FROM c
)
SELECT group_id, topic, "partition", commit_time, previous_offset, committed_offset
FROM o WHERE committed_offset < previous_offset
