-- Night heavy hitters summarised per bot flag.
WITH h AS (
  SELECT ip, coalesce(ua_is_bot <> 0, false) AS is_bot, count(*) AS requests
  FROM hits
  WHERE ts IS NOT NULL AND hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7 AND ip IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) > 100
)
SELECT is_bot, count(*) AS hitters, avg(requests) AS avg_requests, max(requests) AS max_requests
FROM h GROUP BY is_bot
