-- Human, declared and hidden requests with shares of all rows.
WITH c AS (
  SELECT count(*) OVER (PARTITION BY ip) AS request_count,
         coalesce(ua_is_bot > 0, false) AS declared,
         coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                  OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
  FROM hits WHERE ip IS NOT NULL
), f AS (
  SELECT *, NOT declared AND (request_count > 100 OR suspicious_ua) AS is_hidden_bot FROM c
), a AS (
  SELECT count(*) AS total_requests,
         count(*) FILTER (WHERE NOT (declared OR is_hidden_bot)) AS human_requests,
         count(*) FILTER (WHERE declared) AS declared_requests,
         count(*) FILTER (WHERE is_hidden_bot) AS hidden_requests
  FROM f
)
SELECT *, CASE WHEN total_requests = 0 THEN NULL
               ELSE (declared_requests + hidden_requests) / total_requests END AS bot_share,
       CASE WHEN total_requests = 0 THEN NULL ELSE hidden_requests / total_requests END AS hidden_share
FROM a
