-- Ten busiest addresses of the clock hour 2025-03-08 03:00 UTC.
SELECT ip, count(*) AS requests, bool_or(coalesce(ua_is_bot <> 0, false)) AS is_bot
FROM hits
WHERE epoch_us(ts) >= epoch_us(TIMESTAMP '2025-03-08 03:00:00')
  AND epoch_us(ts) < epoch_us(TIMESTAMP '2025-03-08 04:00:00') AND ip IS NOT NULL
GROUP BY ip ORDER BY requests DESC, ip LIMIT 10
