-- Ten bot addresses with most total requests.
WITH c AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(ua_is_bot > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM hits WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
)
SELECT ip, max(request_count) AS total_requests,
       make_timestamp(epoch_us(min(ts))) AS first_seen,
       make_timestamp(epoch_us(max(ts))) AS last_seen, bool_or(is_hidden_bot) AS is_hidden
FROM f WHERE declared OR is_hidden_bot
GROUP BY ip ORDER BY total_requests DESC, ip LIMIT 10
