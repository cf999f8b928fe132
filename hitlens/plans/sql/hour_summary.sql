-- Totals of the clock hour 2025-03-08 03:00 UTC.
WITH s AS (
  SELECT * FROM hits
  WHERE epoch_us(ts) >= epoch_us(TIMESTAMP '2025-03-08 03:00:00')
    AND epoch_us(ts) < epoch_us(TIMESTAMP '2025-03-08 04:00:00')
), a AS (
  SELECT count(*) AS requests, count(DISTINCT ip) AS unique_ips,
         count(*) FILTER (WHERE coalesce(ua_is_bot <> 0, false)) AS bots
  FROM s
)
SELECT requests, unique_ips, bots,
       CASE WHEN requests = 0 THEN NULL ELSE bots / requests END AS bot_share,
       CASE WHEN unique_ips = 0 THEN NULL ELSE requests / unique_ips END AS requests_per_ip
FROM a
