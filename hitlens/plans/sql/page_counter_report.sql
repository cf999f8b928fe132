-- Counter breaks of both layouts after deduplication and removing bot value 1.
WITH log AS (
  SELECT row_seq, epoch_us(ts) AS us, event, ip, CAST(ua_is_bot AS INTEGER) AS ua_is_bot, ua_header,
         randPAS_user_agent_id, randPAS_session_id, page_view_order_number, ua_is_pc, ua_is_mobile,
         ua_is_tablet, node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
         content_author_ids
  FROM hits
  UNION ALL
  SELECT row_seq, epoch_us(try_strptime(ts, '%Y-%m-%dT%H:%M:%S')), event, ip,
         CASE WHEN try_cast(ua_is_bot AS DOUBLE) = floor(try_cast(ua_is_bot AS DOUBLE))
              THEN try_cast(try_cast(ua_is_bot AS DOUBLE) AS INTEGER) END,
         CAST(NULL AS VARCHAR), randPAS_user_agent_id, randPASS_session_id, page_view_order_number,
         CASE ua_is_pc WHEN 1 THEN true WHEN 0 THEN false END,
         CASE ua_is_mobile WHEN 1 THEN true WHEN 0 THEN false END,
         CASE ua_is_tablet WHEN 1 THEN true WHEN 0 THEN false END,
         node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
         content_author_ids
  FROM hits_legacy
), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY us, event, ip, ua_is_bot, ua_header, randPAS_user_agent_id, randPAS_session_id,
      page_view_order_number, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title,
      main_rubric_id, content_is_longread, content_editor_id, content_author_ids
    ORDER BY row_seq) AS k
  FROM log
), r AS (
  SELECT randPAS_user_agent_id AS user_id, randPAS_session_id AS session_id, row_seq,
         page_view_order_number
  FROM d
  WHERE k = 1 AND ua_is_bot IS DISTINCT FROM 1 AND randPAS_user_agent_id IS NOT NULL
    AND randPAS_session_id IS NOT NULL AND page_view_order_number IS NOT NULL
), s AS (
  SELECT *, row_number() OVER w - 1 AS event_index,
         lag(page_view_order_number) OVER w AS previous_number
  FROM r WINDOW w AS (PARTITION BY user_id, session_id ORDER BY row_seq)
)
SELECT user_id, session_id, row_seq, event_index, page_view_order_number, previous_number,
       page_view_order_number - previous_number AS delta,
       CASE WHEN page_view_order_number - previous_number < 0 THEN 'reset' ELSE 'skip' END
         AS anomaly_type
FROM s
WHERE previous_number IS NOT NULL
  AND (page_view_order_number - previous_number < 0 OR page_view_order_number - previous_number > 1)
