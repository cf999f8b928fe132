WITH log AS (
    SELECT row_seq, ts::TIMESTAMP AS ts, event, ip, ua_is_bot, ua_header, randPAS_user_agent_id AS u, randPAS_session_id AS s,
           page_view_order_number AS n, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title, main_rubric_id,
           content_is_longread, content_editor_id, content_author_ids
    FROM hits
    UNION ALL
    SELECT row_seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event, ip,
           CASE WHEN try_cast(ua_is_bot AS DOUBLE) = floor(try_cast(ua_is_bot AS DOUBLE))
                THEN try_cast(try_cast(ua_is_bot AS DOUBLE) AS INTEGER) END,
           NULL, randPAS_user_agent_id, randPASS_session_id, page_view_order_number,
           CASE ua_is_pc WHEN 1 THEN true WHEN 0 THEN false END, CASE ua_is_mobile WHEN 1 THEN true WHEN 0 THEN false END,
           CASE ua_is_tablet WHEN 1 THEN true WHEN 0 THEN false END, node_id, url, title, main_rubric_id,
           content_is_longread, content_editor_id, content_author_ids
    FROM hits_legacy
), marked AS (
    SELECT *, count(ip) OVER (PARTITION BY ip) AS of_ip, row_number() OVER (
        PARTITION BY ts, event, ip, ua_is_bot, ua_header, u, s, n, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title,
                     main_rubric_id, content_is_longread, content_editor_id, content_author_ids ORDER BY row_seq) > 1 AS resent
    FROM log
), steps AS (
    SELECT row_seq, n - lag(n) OVER (PARTITION BY u, s ORDER BY row_seq) AS step FROM marked
    WHERE NOT resent AND ua_is_bot IS DISTINCT FROM 1 AND u IS NOT NULL AND s IS NOT NULL AND n IS NOT NULL
), labelled AS (
    SELECT row_seq, list_sort(list_filter([
        CASE WHEN ua_is_bot > 0 THEN 'declared_bot' END,
        CASE WHEN coalesce(ua_is_bot, 0) <= 0 AND (regexp_matches(lower(coalesce(ua_header, '')), 'bot|spider|crawl') OR of_ip > 100)
             THEN 'hidden_bot' END,
        CASE WHEN resent THEN 'resent' END,
        CASE WHEN coalesce(ua_is_pc, false)::INT + coalesce(ua_is_mobile, false)::INT + coalesce(ua_is_tablet, false)::INT > 1
             THEN 'device_conflict' END,
        CASE WHEN node_id IS NULL AND coalesce(url, title, main_rubric_id::VARCHAR, content_is_longread::VARCHAR,
                                               content_editor_id::VARCHAR, content_author_ids::VARCHAR) IS NOT NULL
             THEN 'missing_content_id' END,
        CASE WHEN step < 0 THEN 'counter_reset' WHEN step > 1 THEN 'counter_skip' END], lambda x: x IS NOT NULL)) AS labels
    FROM marked LEFT JOIN steps USING (row_seq)
)
SELECT row_seq, labels FROM labelled WHERE len(labels) > 0
