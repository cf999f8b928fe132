-- Every declared or hidden bot row.
WITH c AS (
  SELECT row_seq, ts, ip, ua_header, ua_is_bot, count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(ua_is_bot > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM hits WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
)
SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, ip, ua_header, ua_is_bot, request_count,
       is_hidden_bot
FROM f WHERE declared OR is_hidden_bot
