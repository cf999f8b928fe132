WITH log AS (
    SELECT ts::TIMESTAMP AS ts, ip, TRY_CAST(ua_is_bot AS DOUBLE) AS bot, src_file FROM hits
    UNION ALL
    SELECT TRY_CAST(ts AS TIMESTAMP), ip, TRY_CAST(ua_is_bot AS DOUBLE), src_file FROM hits_legacy
)
SELECT ts::DATE AS date, count(*) AS requests, count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (WHERE NOT isnan(bot) AND bot <> 0) AS bots,
       count(DISTINCT src_file) AS source_files,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(src_file, '\d{4}-\d{2}-\d{2}') AS DATE) > ts::DATE) AS late_requests
FROM log WHERE ts IS NOT NULL GROUP BY 1
