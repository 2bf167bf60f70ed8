-- Count messages: admitted records per window as text on the size's topic.
WITH r AS (
  SELECT DISTINCT key, topic, "partition", "offset", "timestamp" FROM telemetry_raw
), c AS (
  SELECT *, max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
  FROM r
), s AS (
  SELECT c.*, sz.window_minutes,
         CAST(sz.window_minutes AS BIGINT) * 60000000 AS step
  FROM c CROSS JOIN (VALUES (1), (2)) AS sz(window_minutes)
), w AS (
  SELECT *,
    "timestamp" - to_microseconds(((epoch_us("timestamp") % step) + step) % step) AS window_start
  FROM s
), f AS (
  SELECT *, window_start + to_microseconds(step) AS window_end,
         window_start + to_microseconds(step) <= clock AS late
  FROM w
)
SELECT 'telemetry.counts.' || window_minutes || 'm' AS topic,
       coalesce(key, 'default-key') AS key,
       CAST(count(*) AS VARCHAR) AS value
FROM f
WHERE NOT late
GROUP BY coalesce(key, 'default-key'), window_minutes, window_start
