-- Hit times of both layouts with their UTC calendar parts.
WITH t AS (
  SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts FROM hits
  UNION ALL
  SELECT row_seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts FROM hits_legacy
)
SELECT row_seq, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute
FROM t
