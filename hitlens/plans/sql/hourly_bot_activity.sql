-- Requests per UTC hour split into human, declared-bot and hidden-bot rows.
WITH c AS (
  SELECT ts, count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(ua_is_bot > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM hits WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
)
SELECT CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE NOT (declared OR is_hidden_bot)) AS human_requests,
       count(*) FILTER (WHERE declared) AS declared_requests,
       count(*) FILTER (WHERE is_hidden_bot) AS hidden_requests
FROM f WHERE ts IS NOT NULL GROUP BY 1
