-- One-row overview of the current-layout log; bots by the nonzero rule.
WITH a AS (
  SELECT count(*) AS rows,
         min(CAST(make_timestamp(epoch_us(ts)) AS DATE)) AS first_date,
         max(CAST(make_timestamp(epoch_us(ts)) AS DATE)) AS last_date,
         count(DISTINCT ip) AS unique_ips,
         count(*) FILTER (WHERE coalesce(ua_is_bot <> 0, false)) AS bots
  FROM hits
)
SELECT rows, first_date, last_date, unique_ips, bots,
       CASE WHEN rows = 0 THEN NULL ELSE bots / rows END AS bot_share
FROM a
