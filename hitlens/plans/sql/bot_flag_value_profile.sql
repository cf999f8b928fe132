-- Raw declared-bot values of both layouts and their readings.
WITH r AS (
  SELECT 'hits' AS source, CAST(ua_is_bot AS VARCHAR) AS raw_value FROM hits
  UNION ALL
  SELECT 'hits_legacy' AS source, ua_is_bot AS raw_value FROM hits_legacy
), g AS (
  SELECT source, raw_value, count(*) AS rows FROM r GROUP BY source, raw_value
), v AS (
  SELECT *, CASE WHEN isnan(try_cast(raw_value AS DOUBLE)) THEN NULL
                 ELSE try_cast(raw_value AS DOUBLE) END AS value
  FROM g
)
SELECT source, raw_value, rows, value, coalesce(value > 0, false) AS positive,
       coalesce(value <> 0, false) AS nonzero, coalesce(value = 1, false) AS dropped_as_declared
FROM v
