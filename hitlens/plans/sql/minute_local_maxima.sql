-- Minutes strictly above the ten rows on each side of the per-minute series.
WITH s AS (
  SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS ts, count(*) AS requests
  FROM hits WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1
), w AS (
  SELECT *, max(requests) OVER (ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS before,
         max(requests) OVER (ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS after
  FROM s
)
SELECT ts, requests, CASE WHEN requests > before AND requests > after THEN requests END AS local_max
FROM w
