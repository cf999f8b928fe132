-- Declared and hidden bot rows over both layouts.
WITH log AS (
  SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, ip, ua_header, ua_is_bot,
         CAST(ua_is_bot AS DOUBLE) AS v
  FROM hits
  UNION ALL
  SELECT row_seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), ip, CAST(NULL AS VARCHAR),
         CASE WHEN try_cast(ua_is_bot AS DOUBLE) = floor(try_cast(ua_is_bot AS DOUBLE))
              THEN try_cast(try_cast(ua_is_bot AS DOUBLE) AS INTEGER) END,
         CASE WHEN isnan(try_cast(ua_is_bot AS DOUBLE)) THEN NULL
              ELSE try_cast(ua_is_bot AS DOUBLE) END
  FROM hits_legacy
), c AS (
  SELECT *, count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(v > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM log WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
)
SELECT row_seq, ts, ip, ua_header, ua_is_bot, request_count, suspicious_ua, is_hidden_bot,
       declared OR is_hidden_bot AS is_bot
FROM f WHERE declared OR is_hidden_bot
