-- Rows of the clock hour 2025-03-08 03:00 UTC from its heavy-hitter addresses.
WITH s AS (
  SELECT row_seq, ts, ip, coalesce(ua_is_bot <> 0, false) AS is_bot, ua_header FROM hits
  WHERE epoch_us(ts) >= epoch_us(TIMESTAMP '2025-03-08 03:00:00')
    AND epoch_us(ts) < epoch_us(TIMESTAMP '2025-03-08 04:00:00')
), h AS (
  SELECT ip FROM s WHERE ip IS NOT NULL GROUP BY ip, is_bot HAVING count(*) > 100
)
SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, ip, is_bot,
       CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       CAST(minute(make_timestamp(epoch_us(ts))) AS INTEGER) AS minute, ua_header
FROM s WHERE ip IN (SELECT ip FROM h)
