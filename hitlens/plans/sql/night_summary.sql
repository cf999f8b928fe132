-- Night slice (UTC hours 0 to 7) totals.
WITH n AS (
  SELECT * FROM hits
  WHERE ts IS NOT NULL AND hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7
), a AS (
  SELECT count(*) AS rows, count(DISTINCT ip) AS unique_ips,
         count(*) FILTER (WHERE coalesce(ua_is_bot <> 0, false)) AS bots
  FROM n
)
SELECT rows, unique_ips, bots, CASE WHEN rows = 0 THEN NULL ELSE bots / rows END AS bot_share
FROM a
