-- Night rows per date, in date order.
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date, count(*) AS requests
FROM hits
WHERE ts IS NOT NULL AND hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7
GROUP BY 1 ORDER BY 1
