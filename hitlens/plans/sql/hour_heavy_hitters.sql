-- (ip, bot flag) groups with more than 100 rows in the clock hour 2025-03-08 03:00 UTC.
SELECT ip, coalesce(ua_is_bot <> 0, false) AS is_bot, count(*) AS requests
FROM hits
WHERE epoch_us(ts) >= epoch_us(TIMESTAMP '2025-03-08 03:00:00')
  AND epoch_us(ts) < epoch_us(TIMESTAMP '2025-03-08 04:00:00') AND ip IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 100
