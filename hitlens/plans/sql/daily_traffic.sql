-- Requests, distinct addresses and nonzero-rule bots per UTC date.
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date, count(*) AS requests,
       count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (WHERE coalesce(ua_is_bot <> 0, false)) AS bots
FROM hits WHERE ts IS NOT NULL GROUP BY 1
