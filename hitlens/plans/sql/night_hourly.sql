-- Night traffic per hour.
SELECT CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       count(DISTINCT ip) AS ips, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(ua_is_bot <> 0, false)) AS bots
FROM hits
WHERE ts IS NOT NULL AND hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7
GROUP BY 1
