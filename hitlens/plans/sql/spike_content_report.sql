WITH log AS (
    SELECT ts::TIMESTAMP AS ts, event, node_id, src_file FROM hits
    UNION ALL SELECT try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event, node_id, src_file FROM hits_legacy
), views AS (
    SELECT ts, node_id FROM log WHERE event = 'page_view' AND ts IS NOT NULL
), days AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(src_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS day FROM log
), peaks AS (
    SELECT date_trunc('minute', ts) AS m, count(*) AS n FROM views GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
), items AS (
    SELECT m AS ts, node_id, count(*) AS page_views, count(*) / any_value(n) AS share
    FROM views JOIN peaks ON date_trunc('minute', views.ts) = m GROUP BY 1, 2
), usual AS (
    SELECT node_id, count(*) / (SELECT count(*) FROM views) AS usual_share FROM views GROUP BY 1
)
SELECT ts, i.node_id, page_views, share, usual_share, share / usual_share AS lift
FROM items i JOIN usual u ON i.node_id IS NOT DISTINCT FROM u.node_id
