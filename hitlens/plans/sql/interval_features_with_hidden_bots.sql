-- 5-minute buckets where bots include busy addresses and bot-like agents.
WITH c AS (
  SELECT ip, count(*) AS n FROM hits WHERE ip IS NOT NULL GROUP BY ip
), b AS (
  SELECT make_timestamp((epoch_us(h.ts) // 300000000) * 300000000) AS time_interval, h.ip,
         coalesce(h.ua_is_bot > 0, false)
         OR coalesce(contains(lower(h.ua_header), 'bot') OR contains(lower(h.ua_header), 'spider')
                     OR contains(lower(h.ua_header), 'crawl'), false)
         OR coalesce(c.n > 100, false) AS bot
  FROM hits h LEFT JOIN c ON h.ip = c.ip
  WHERE h.ts IS NOT NULL
), a AS (
  SELECT time_interval, count(ip) AS requests, count(DISTINCT ip) AS unique_ips,
         count(*) FILTER (WHERE bot) AS bot_count, count(*) FILTER (WHERE NOT bot) AS human_count
  FROM b GROUP BY 1
)
SELECT time_interval, requests, unique_ips, bot_count / (bot_count + human_count) AS bot_ratio,
       bot_count, human_count
FROM a
