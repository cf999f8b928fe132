-- Declared, busy-address and agent signals per row with a non-null address.
WITH c AS (
  SELECT row_seq, ip, count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(ua_is_bot > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM hits WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
)
SELECT row_seq, ip, request_count, declared, suspicious_ua, is_hidden_bot,
       declared OR is_hidden_bot AS is_bot
FROM f
