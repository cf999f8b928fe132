-- 5-minute epoch-aligned buckets with the declared-bot mix.
WITH b AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS time_interval, ip,
         coalesce(ua_is_bot > 0, false) AS bot
  FROM hits WHERE ts IS NOT NULL
), a AS (
  SELECT time_interval, count(ip) AS requests, count(DISTINCT ip) AS unique_ips,
         count(*) FILTER (WHERE bot) AS bot_count, count(*) FILTER (WHERE NOT bot) AS human_count
  FROM b GROUP BY 1
)
SELECT time_interval, requests, unique_ips, bot_count / (bot_count + human_count) AS bot_ratio,
       bot_count, human_count
FROM a
