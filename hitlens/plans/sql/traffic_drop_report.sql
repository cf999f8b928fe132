WITH log AS (
    SELECT ts::TIMESTAMP AS ts, event, node_id, src_file FROM hits
    UNION ALL SELECT try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event, node_id, src_file FROM hits_legacy
), views AS (
    SELECT ts, node_id FROM log WHERE event = 'page_view' AND ts IS NOT NULL
), days AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(src_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS day FROM log
), buckets AS (
    SELECT day + to_minutes(5 * i::INT) AS b, i FROM days, range(288) r(i) WHERE day IS NOT NULL
), counted AS (
    SELECT b, i, (SELECT count(*) FROM views WHERE time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') = b) AS n FROM buckets
), usual AS (
    SELECT b, n, (SELECT median(o.n) FROM counted o WHERE o.i = c.i AND o.b <> c.b) AS u FROM counted c
), low AS (
    SELECT *, b - to_minutes(5 * (row_number() OVER (ORDER BY b))::INT) AS run FROM usual WHERE n < 0.5 * u
)
SELECT min(b) AS start_ts, max(b) + INTERVAL 5 MINUTE AS end_ts, sum(n)::BIGINT AS requests, sum(u)::DOUBLE AS usual_requests
FROM low GROUP BY run
