-- Totals per UTC hour of day with the bot fraction.
SELECT CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour, count(*) AS requests,
       count(DISTINCT ip) AS unique_ips,
       avg(CASE WHEN coalesce(ua_is_bot <> 0, false) THEN 1.0 ELSE 0.0 END) AS bot_percentage
FROM hits WHERE ts IS NOT NULL GROUP BY 1
