-- Lateness and disorder of arrivals per daily file.
WITH r AS (
  SELECT src_file, ts,
         max(ts) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM hits
), l AS (
  SELECT src_file, ts,
         CASE WHEN ts IS NOT NULL AND before IS NOT NULL THEN
           CASE WHEN epoch_us(before) > epoch_us(ts)
                THEN (epoch_us(before) - epoch_us(ts)) // 1000000 ELSE 0 END END AS lag,
         CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day
  FROM r
)
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(make_timestamp(epoch_us(ts)) AS DATE) < file_day)
         AS late_rows,
       count(*) FILTER (WHERE lag > 600) AS out_of_order_rows, max(lag) AS max_lag_seconds
FROM l GROUP BY src_file
