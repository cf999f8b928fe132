-- Night rows of night heavy-hitter addresses over both layouts.
WITH log AS (
  SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, ip, CAST(ua_is_bot AS DOUBLE) AS v, ua_header
  FROM hits
  UNION ALL
  SELECT row_seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), ip,
         CASE WHEN isnan(try_cast(ua_is_bot AS DOUBLE)) THEN NULL ELSE try_cast(ua_is_bot AS DOUBLE) END,
         CAST(NULL AS VARCHAR)
  FROM hits_legacy
), n AS (
  SELECT row_seq, ts, ip, coalesce(v <> 0, false) AS is_bot, ua_header
  FROM log WHERE ts IS NOT NULL AND hour(ts) BETWEEN 0 AND 7
), h AS (
  SELECT ip FROM n WHERE ip IS NOT NULL GROUP BY ip, is_bot HAVING count(*) > 100
)
SELECT row_seq, ts, ip, is_bot, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, ua_header
FROM n WHERE ip IN (SELECT ip FROM h)
