-- Resets with the leader epochs around them and the time of recovery.
WITH c AS (
  SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM failover_commits
), o AS (
  SELECT *, row_number() OVER w AS n, lag(committed_offset) OVER w AS previous_offset, lag(commit_time) OVER w AS previous_time
  FROM c WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset)
), r AS (
  SELECT *,
    (SELECT max(leader_epoch) FROM failover_commits f
     WHERE f.topic = o.topic AND f."partition" = o."partition" AND f.commit_time <= o.previous_time) AS previous_epoch,
    (SELECT max(leader_epoch) FROM failover_commits f
     WHERE f.topic = o.topic AND f."partition" = o."partition" AND f.commit_time <= o.commit_time) AS epoch,
    (SELECT min(l.commit_time) FROM o l
     WHERE l.group_id = o.group_id AND l.topic = o.topic AND l."partition" = o."partition"
       AND l.n > o.n AND l.committed_offset >= o.previous_offset) AS recovered_at
  FROM o WHERE committed_offset < previous_offset
)
SELECT group_id, topic, "partition", commit_time, previous_offset, committed_offset, previous_epoch, epoch,
       CASE WHEN previous_epoch IS NULL THEN 'unknown' WHEN epoch > previous_epoch THEN 'failover' ELSE 'rewind' END AS cause,
       recovered_at
FROM r
