-- First offset of each partition that holds a record of a window still open.
WITH pos AS (
  SELECT topic, "partition", committed_offset AS position FROM offset_commits WHERE group_id = 'window-stats'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) = 1
), r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(key, 'default-key') AS device, position
  FROM telemetry_raw JOIN pos USING (topic, "partition")
), c AS (
  SELECT topic, "partition", position, max("timestamp") FILTER ("offset" < position) AS clock FROM r GROUP BY ALL
), w AS (
  SELECT topic, "partition", "offset", device, window_minutes, epoch_us("timestamp") // (window_minutes * 60000000) AS n
  FROM r JOIN c USING (topic, "partition", position), (SELECT window_minutes::BIGINT AS window_minutes FROM window_routes WHERE enabled)
  WHERE "offset" < position
    AND (epoch_us("timestamp") // (window_minutes * 60000000) + 1) * window_minutes * 60000000 > epoch_us(clock)
), s AS (
  SELECT topic, "partition", min("offset") AS first, count(DISTINCT (device, window_minutes, n)) AS open_windows FROM w GROUP BY ALL
)
SELECT c.topic, c."partition", c.position, c.clock, coalesce(s.first, c.position) AS start_offset,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r."partition" = c."partition"
          AND r."offset" >= s.first AND r."offset" < c.position) AS reread,
       coalesce(s.open_windows, 0) AS open_windows
FROM c LEFT JOIN s USING (topic, "partition")
