WITH log AS (
    SELECT src_file, ts::TIMESTAMP AS ts, event FROM hits
    UNION ALL SELECT src_file, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event FROM hits_legacy
), minutes AS (
    SELECT src_file, date_trunc('minute', ts) AS m, count(*) AS n FROM log WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY m ORDER BY src_file) = 1 AS first FROM minutes
)
SELECT f.src_file, count(*) FILTER (k.src_file = f.src_file AND first) AS minutes_added,
       count(*) FILTER (k.src_file = f.src_file AND NOT first) AS minutes_revised,
       coalesce(sum(n) FILTER (k.src_file = f.src_file AND NOT first), 0)::BIGINT AS requests_revised,
       coalesce(max(n) FILTER (k.src_file = f.src_file AND NOT first), 0)::BIGINT AS largest_revision,
       count(DISTINCT m) AS series_minutes, coalesce(sum(n), 0)::BIGINT AS series_requests
FROM (SELECT DISTINCT src_file FROM log) f LEFT JOIN marked k ON k.src_file <= f.src_file GROUP BY f.src_file
