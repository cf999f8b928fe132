-- Night rows of the night heavy-hitter addresses.
WITH n AS (
  SELECT row_seq, ts, ip, coalesce(ua_is_bot <> 0, false) AS is_bot, ua_header
  FROM hits WHERE ts IS NOT NULL AND hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7
), h AS (
  SELECT ip FROM n WHERE ip IS NOT NULL GROUP BY ip, is_bot HAVING count(*) > 100
)
SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, ip, is_bot,
       CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       CAST(minute(make_timestamp(epoch_us(ts))) AS INTEGER) AS minute, ua_header
FROM n WHERE ip IN (SELECT ip FROM h)
