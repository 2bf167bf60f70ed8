-- The twenty devices with most distinct records and their share.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'default-key') AS device FROM telemetry_raw
), d AS (
  SELECT device, count(*) AS records FROM r GROUP BY device
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, device ASC) AS INTEGER) AS rank,
       device, records, records / sum(records) OVER () AS share
FROM d
QUALIFY rank <= 20
