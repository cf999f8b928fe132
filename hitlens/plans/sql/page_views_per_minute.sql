-- Page views per UTC minute.
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS ts, count(*) AS requests
FROM hits WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1
