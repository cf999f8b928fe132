WITH log AS (
    SELECT ts::TIMESTAMP AS ts, event, node_id, src_file FROM hits
    UNION ALL SELECT try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event, node_id, src_file FROM hits_legacy
), views AS (
    SELECT ts, node_id FROM log WHERE event = 'page_view' AND ts IS NOT NULL
), days AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(src_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS day FROM log
), airings AS (
    SELECT sched_seq, title, start_ts::TIMESTAMP AS a, start_ts::TIMESTAMP + to_seconds(dur) AS z FROM tv_schedule
    WHERE title IS NOT NULL AND start_ts IS NOT NULL AND dur IS NOT NULL
), own AS (
    SELECT * FROM airings WHERE a::DATE IN (SELECT day FROM days) AND z::DATE IN (SELECT day FROM days)
), windows AS (
    SELECT sched_seq, title, to_days((day - a::DATE)::INT) AS moved, a, z FROM own, days WHERE day IS NOT NULL
), allowed AS (
    SELECT sched_seq, moved, a + moved AS a, z + moved AS z FROM windows w
    WHERE (z + moved)::DATE IN (SELECT day FROM days) AND (moved = INTERVAL 0 DAY OR NOT EXISTS (
        SELECT 1 FROM tv_schedule s WHERE s.title = w.title AND s.start_ts::DATE = (w.a + w.moved)::DATE))
), counted AS (
    SELECT sched_seq, moved, (count(ts))::BIGINT AS n FROM allowed LEFT JOIN views ON ts BETWEEN a AND z GROUP BY ALL
), airing AS (
    SELECT sched_seq, max(n) FILTER (WHERE moved = INTERVAL 0 DAY) AS requests,
           count(*) FILTER (WHERE moved <> INTERVAL 0 DAY) AS baseline_days,
           avg(n) FILTER (WHERE moved <> INTERVAL 0 DAY) AS expected_requests
    FROM counted GROUP BY 1
)
SELECT sched_seq, title, a AS start_ts, requests, baseline_days, expected_requests, requests - expected_requests AS lift,
       avg(requests - expected_requests) OVER (PARTITION BY title) AS programme_lift
FROM own JOIN airing USING (sched_seq)
